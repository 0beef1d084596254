SELECT DISTINCT *,
       CASE WHEN customer_id IS NULL OR check_in_date IS NULL OR check_out_date IS NULL OR amount_spent IS NULL
                 OR room_type IS NULL OR booking_channel IS NULL OR num_adults IS NULL OR num_children IS NULL
                 OR status IS NULL THEN 'missing_value'
            WHEN length(room_type) > 50 OR length(booking_channel) > 50 OR length(special_requests) > 100
                 OR length(status) > 20 THEN 'too_long' END AS fault
FROM booking_feed
