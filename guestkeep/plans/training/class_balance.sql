-- uses: stratified_quotas
SELECT *, active_count / nullif(churned_count, 0) AS active_per_churned,
       (active_count + churned_count) / nullif(2 * active_count, 0) AS active_weight,
       (active_count + churned_count) / nullif(2 * churned_count, 0) AS churned_weight
FROM (
    SELECT unnest(['before', 'after']) AS stage,
           unnest([active, greatest(active, 3 * churned // 5)]) AS active_count,
           unnest([churned, greatest(churned, 3 * active // 5)]) AS churned_count
    FROM (
        SELECT active_count AS active, customer_count - active_count AS churned
        FROM stratified_quotas WHERE split = 'train'
    )
)
