WITH checks (table_name, check_name, stage, rows_checked, failing_rows) AS (
    SELECT 'bookings', 'schema', 1, count(*), count(*) FILTER (NOT (
           customer_id > 0 AND amount_spent BETWEEN 0 AND 5000
           AND num_adults BETWEEN 1 AND 10 AND num_children BETWEEN 0 AND 10
           AND room_type IN ('Queen Bed', 'King Bed', 'Suite')
           AND booking_channel IN ('Direct Website', 'Agent', 'OTA (Portal)', 'Walk-in')
           AND status IN ('Checked-Out', 'Cancelled', 'No-Show')))
    FROM bookings
    UNION ALL
    SELECT 'bookings', 'date_order', 2, count(*), count(*) FILTER (check_out_date <= check_in_date) FROM bookings
    UNION ALL
    SELECT 'bookings', 'duplicate_id', 3, count(*), count(*) - count(DISTINCT booking_id) FROM bookings
    UNION ALL
    SELECT 'bookings', 'nights', 4, count(*), count(*) FILTER (check_out_date - check_in_date NOT BETWEEN 1 AND 30)
    FROM bookings
    UNION ALL
    SELECT 'customers', 'schema', 1, count(*), count(*) FILTER (age NOT BETWEEN 18 AND 100
           OR job_category NOT IN ('business_traveler', 'vacation_traveler', 'occasional_visitor'))
    FROM customers
    UNION ALL
    SELECT 'customers', 'duplicate_id', 2, count(*), count(*) - count(DISTINCT customer_id) FROM customers
    UNION ALL
    SELECT 'support_logs', 'empty_text', 1, count(*), count(*) FILTER (log_text = '') FROM support_logs
    UNION ALL
    SELECT 'support_logs', 'customer_id', 2, count(*), count(*) FILTER (customer_id <= 0) FROM support_logs
)
SELECT *, failing_rows > 0 AND failing_rows = sum(failing_rows) OVER (PARTITION BY table_name ORDER BY stage)
              AS is_verdict
FROM checks
