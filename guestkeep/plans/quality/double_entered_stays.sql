SELECT booking_id, min(booking_id) OVER same AS kept_booking_id, count(*) OVER same AS entry_count,
       customer_id, check_in_date, amount_spent, status
FROM bookings
WINDOW same AS (PARTITION BY customer_id, check_in_date, check_out_date, amount_spent, room_type, booking_channel,
                             num_adults, num_children, special_requests, status)
QUALIFY booking_id <> kept_booking_id
