SELECT interaction_id, l.customer_id, booking_id, room_type,
       (logged_at::DATE - check_in_date)::INT AS days_after_check_in,
       logged_at::DATE <= check_out_date AS during_stay
FROM support_logs AS l ASOF LEFT JOIN (
    SELECT * FROM bookings WHERE status = 'Checked-Out'
    QUALIFY row_number() OVER (PARTITION BY customer_id, check_in_date ORDER BY check_out_date DESC, booking_id) = 1
) AS b ON l.customer_id = b.customer_id AND logged_at::DATE >= check_in_date
