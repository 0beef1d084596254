WITH keyed (table_name, row_key, message_id, content) AS (
    SELECT 'customers', customer_id::VARCHAR, message_id, dense_rank() OVER (ORDER BY join_date, age, job_category)
    FROM (FROM customers UNION ALL BY NAME FROM customer_feed)
    UNION ALL
    SELECT 'bookings', booking_id, message_id, dense_rank() OVER (
               ORDER BY customer_id, check_in_date, check_out_date, amount_spent, room_type, booking_channel,
                        num_adults, num_children, special_requests, status)
    FROM (FROM bookings UNION ALL BY NAME FROM booking_feed)
    UNION ALL
    SELECT 'support_logs', interaction_id, message_id, dense_rank() OVER (ORDER BY customer_id, logged_at, log_text)
    FROM (FROM support_logs UNION ALL BY NAME FROM support_log_feed)
)
SELECT table_name, row_key, count(*) - count(message_id) AS stored_rows, count(message_id) AS feed_rows,
       count(DISTINCT message_id) AS message_count, count(DISTINCT content) AS version_count
FROM keyed WHERE row_key IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
