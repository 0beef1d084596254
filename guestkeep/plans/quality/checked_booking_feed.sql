SELECT *, check_out_date - check_in_date AS nights,
       (nights IS NOT NULL AND customer_id > 0 AND amount_spent BETWEEN 0 AND 5000
           AND num_adults BETWEEN 1 AND 10 AND num_children BETWEEN 0 AND 10
           AND room_type IN ('Queen Bed', 'King Bed', 'Suite')
           AND booking_channel IN ('Direct Website', 'Agent', 'OTA (Portal)', 'Walk-in')
           AND status IN ('Checked-Out', 'Cancelled', 'No-Show')) IS NOT TRUE AS breaks_schema
FROM booking_feed
