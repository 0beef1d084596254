-- uses: master_dataset
SELECT job_category, value_tier, count(*) AS customer_count, sum(is_churned)::BIGINT AS churned_count,
       100 * churned_count / customer_count AS churn_pct,
       sum(monetary_total_spent::DECIMAL(18, 2))::DOUBLE AS total_spent,
       coalesce(sum(monetary_total_spent::DECIMAL(18, 2)) FILTER (is_churned = 1), 0)::DOUBLE AS churned_spent,
       min(monetary_total_spent) AS min_spent, max(monetary_total_spent) AS max_spent
FROM master_dataset
GROUP BY job_category, value_tier
