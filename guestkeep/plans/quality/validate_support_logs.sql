SELECT batch_date, count(*) AS rows_checked, count(*) FILTER (coalesce(log_text, '') = '') AS empty_text_failures,
       count(*) FILTER (customer_id <= 0) AS customer_id_failures,
       CASE WHEN empty_text_failures > 0 THEN 'empty_text' WHEN customer_id_failures > 0 THEN 'customer_id'
            ELSE 'valid' END AS verdict
FROM support_log_feed
GROUP BY batch_date
