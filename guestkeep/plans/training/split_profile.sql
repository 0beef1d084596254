-- uses: time_aware_split, stratified_quotas
SELECT strategy, split, customer_count, churned_count,
       100 * customer_count / nullif(sum(customer_count) OVER (PARTITION BY strategy), 0) AS share_pct,
       100 * churned_count / nullif(customer_count, 0) AS churn_pct, min_recency, max_recency
FROM (
    SELECT 'time_aware' AS strategy, split, count(customer_id) AS customer_count,
           count(*) FILTER (is_churned = 1) AS churned_count,
           min(recency_days) AS min_recency, max(recency_days) AS max_recency
    FROM stratified_quotas LEFT JOIN time_aware_split USING (split) GROUP BY split
    UNION ALL
    SELECT 'stratified', split, customer_count, customer_count - active_count, NULL, NULL FROM stratified_quotas
)
