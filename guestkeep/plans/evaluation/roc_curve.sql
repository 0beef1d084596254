-- uses: scored_labels
WITH gains AS (
    SELECT model_name, score AS threshold, sum(is_churned) AS churned, sum(1 - is_churned) AS active
    FROM scored_labels GROUP BY ALL
), points AS (
    SELECT model_name, threshold, sum(churned) OVER falling AS tp, sum(active) OVER falling AS fp
    FROM gains
    WINDOW falling AS (PARTITION BY model_name ORDER BY threshold DESC)
    QUALIFY row_number() OVER falling = 1 OR [churned, active] IS DISTINCT FROM lead([churned, active]) OVER falling
    UNION ALL SELECT DISTINCT model_name, NULL::DOUBLE, 0, 0 FROM gains
)
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY tp + fp) - 1 AS point_no, threshold,
       tp::BIGINT AS tp, fp::BIGINT AS fp,
       tp / nullif(max(tp) OVER (PARTITION BY model_name), 0) AS tpr,
       fp / nullif(max(fp) OVER (PARTITION BY model_name), 0) AS fpr
FROM points
