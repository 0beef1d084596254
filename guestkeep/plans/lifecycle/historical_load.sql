WITH loaded AS (
    SELECT customer_id FROM customers WHERE length(job_category) <= 50
), sizes (table_name, rows_read, rows_stored) AS (
    SELECT 'customers', count(*), count(*) FILTER (customer_id IN (FROM loaded)) FROM customers
    UNION ALL
    SELECT 'bookings', count(*), count(*) FILTER (
               customer_id IN (FROM loaded) AND length(room_type) <= 50 AND length(booking_channel) <= 50
               AND length(coalesce(special_requests, '')) <= 100 AND length(status) <= 20)
    FROM bookings
    UNION ALL
    SELECT 'support_logs', count(*), count(*) FILTER (customer_id IN (FROM loaded)) FROM support_logs
)
SELECT table_name, rows_read, rows_read - rows_stored AS rows_rejected, rows_stored FROM sizes
