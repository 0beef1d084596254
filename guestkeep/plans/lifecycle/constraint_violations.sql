WITH loaded AS (
    SELECT customer_id FROM customers WHERE length(job_category) <= 50
), decided (table_name, row_key, reason) AS (
    SELECT 'customers', customer_id::VARCHAR, 'too_long' FROM customers ANTI JOIN loaded USING (customer_id)
    UNION ALL
    SELECT 'bookings', booking_id,
           CASE WHEN length(room_type) > 50 OR length(booking_channel) > 50 OR length(special_requests) > 100
                     OR length(status) > 20 THEN 'too_long'
                WHEN customer_id NOT IN (FROM loaded) THEN 'unknown_customer' END
    FROM bookings
    UNION ALL
    SELECT 'support_logs', interaction_id, 'unknown_customer' FROM support_logs ANTI JOIN loaded USING (customer_id)
)
SELECT * FROM decided WHERE reason IS NOT NULL
