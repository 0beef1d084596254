-- uses: scored_labels
SELECT model_name, job_category, min(score) FILTER (4 * hits > 3 * chosen) AS threshold,
       coalesce(arg_min(chosen, score) FILTER (4 * hits > 3 * chosen), 0) AS selected_count,
       coalesce(arg_min(hits / chosen, score) FILTER (4 * hits > 3 * chosen), 0) AS precision_score,
       coalesce(arg_min(hits, score) FILTER (4 * hits > 3 * chosen) / sum(is_churned), 0) AS recall_score
FROM (
    SELECT *, sum(is_churned) OVER selected AS hits, count(*) OVER selected AS chosen
    FROM scored_labels WINDOW selected AS (PARTITION BY model_name, job_category ORDER BY score DESC)
)
GROUP BY model_name, job_category
