SELECT * FROM (
    SELECT 'bookings' AS table_name, booking_id AS row_key, customer_id, check_in_date AS event_date FROM bookings
    UNION ALL SELECT 'support_logs', interaction_id, customer_id, logged_at::DATE FROM support_logs
)
WHERE customer_id NOT IN (SELECT customer_id FROM customers)
