SELECT 'customers' AS table_name, count(*) AS row_count, min(join_date) AS first_date, max(join_date) AS last_date
FROM customers
UNION ALL SELECT 'bookings', count(*), min(check_in_date), max(check_in_date) FROM bookings
UNION ALL SELECT 'support_logs', count(*), min(logged_at)::DATE, max(logged_at)::DATE FROM support_logs
