-- uses: scored_labels
-- The Mann-Whitney statistic, from ranks with ties averaged.
SELECT model_name, sum(is_churned)::BIGINT AS churned_count, count(*) - churned_count AS active_count,
       (sum(is_churned * mid_rank) - churned_count * (churned_count + 1) / 2)
           / nullif(churned_count * active_count, 0) AS roc_auc
FROM (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM scored_labels WINDOW by_score AS (PARTITION BY model_name ORDER BY score)
)
GROUP BY model_name
