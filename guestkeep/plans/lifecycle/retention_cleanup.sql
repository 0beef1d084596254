-- uses: customer_purge_list
WITH counts (table_name, rows_before, rows_deleted, rows_held_back) AS (
    SELECT 'customers', count(*), count(*) FILTER (decision = 'purged'), count(*) FILTER (decision = 'held_back')
    FROM customers LEFT JOIN customer_purge_list USING (customer_id)
    UNION ALL
    SELECT 'bookings', count(*), count(*) FILTER (check_in_date < DATE '2020-01-03'), 0 FROM bookings
    UNION ALL
    SELECT 'support_logs', count(*), count(*) FILTER (logged_at < TIMESTAMP '2020-01-02 12:00:00'), 0 FROM support_logs
)
SELECT *, rows_before - rows_deleted AS rows_after FROM counts
