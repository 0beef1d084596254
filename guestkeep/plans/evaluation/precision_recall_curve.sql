-- uses: scored_labels
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY threshold NULLS LAST) - 1 AS point_no,
       threshold, precision_score, recall_score
FROM (
    SELECT model_name, score AS threshold, avg(is_churned) OVER selected AS precision_score,
           sum(is_churned) OVER selected / greatest(sum(is_churned) OVER (PARTITION BY model_name), 1) AS recall_score
    FROM scored_labels WINDOW selected AS (PARTITION BY model_name ORDER BY score DESC)
    UNION SELECT model_name, NULL, 1, 0 FROM scored_labels
)
