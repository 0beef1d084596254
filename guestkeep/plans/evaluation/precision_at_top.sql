-- uses: scored_labels
SELECT model_name, count(*) AS customer_count, count(*) FILTER (in_top) AS top_count,
       count(*) FILTER (in_top AND is_churned = 1) AS top_churned, min(score) FILTER (in_top) AS lowest_score,
       top_churned / top_count AS precision_score,
       top_churned / greatest(sum(is_churned), 1) AS recall_score,
       coalesce(precision_score / nullif(avg(is_churned), 0), 0) AS lift
FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY score DESC, customer_id)
                  <= ceil(count(*) OVER (PARTITION BY model_name) / 5) AS in_top
    FROM scored_labels
)
GROUP BY model_name
