-- uses: churn_labels
SELECT job_category, least(coalesce(contacts, 0), 5)::INT AS contact_count, count(*) AS customer_count,
       sum(is_churned)::BIGINT AS churned_count, 100 * churned_count / customer_count AS churn_pct
FROM churn_labels LEFT JOIN (
    SELECT customer_id, count(*) AS contacts FROM support_logs
    WHERE logged_at <= TIMESTAMP '2024-12-31 12:00:00' GROUP BY ALL
) USING (customer_id)
GROUP BY job_category, contact_count
