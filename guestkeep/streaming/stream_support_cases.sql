WITH marked AS (
    SELECT *, logged_at > lag(logged_at) OVER (PARTITION BY customer_id ORDER BY logged_at) + INTERVAL 48 HOUR AS opens
    FROM support_logs
)
SELECT customer_id, min(logged_at) AS first_log_at, max(logged_at) AS last_log_at, count(*) AS log_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY logged_at) AS case_no FROM marked)
GROUP BY customer_id, case_no
