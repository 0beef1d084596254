WITH metrics (metric, matching_rows, total_rows) AS (
    SELECT 'valid_dates', count(*) FILTER (check_out_date > check_in_date), count(*) FROM bookings
    UNION ALL
    SELECT 'valid_nights', count(*) FILTER (check_out_date - check_in_date BETWEEN 1 AND 30), count(*) FROM bookings
    UNION ALL
    SELECT 'valid_amounts', count(*) FILTER (amount_spent BETWEEN 0 AND 5000), count(*) FROM bookings
    UNION ALL
    SELECT 'cancelled_or_no_show', count(*) FILTER (status IN ('Cancelled', 'No-Show')), count(*) FROM bookings
    UNION ALL
    SELECT 'double_entries', count(*) - count(DISTINCT content), count(*)
    FROM (SELECT * EXCLUDE (booking_id) FROM bookings) AS content
    UNION ALL
    SELECT 'customers_with_logs', count(*) FILTER (customer_id IN (SELECT customer_id FROM support_logs)), count(*)
    FROM customers
)
SELECT *, 100 * matching_rows / nullif(total_rows, 0) AS matching_pct FROM metrics
