SELECT customer_id, count(logged_at) AS log_count, count(DISTINCT logged_at::DATE) AS contact_days,
       count(*) FILTER (DATE '2024-12-31' - logged_at::DATE BETWEEN 0 AND 89) AS logs_90d,
       (DATE '2024-12-31' - max(logged_at)::DATE)::INT AS days_since_last_log,
       avg(length(log_text)) AS avg_text_length,
       log_count / any_value(stays) AS logs_per_stay
FROM customers
LEFT JOIN (SELECT * FROM support_logs WHERE logged_at <= TIMESTAMP '2024-12-31 12:00:00') USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS stays FROM bookings
    WHERE status = 'Checked-Out' AND check_in_date <= DATE '2024-12-31' GROUP BY ALL
) USING (customer_id)
GROUP BY customer_id
