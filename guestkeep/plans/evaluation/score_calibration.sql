-- uses: scored_labels
WITH bands AS (
    SELECT model_name, least(floor(score * 10), 9)::INT AS score_band, count(*) AS customer_count,
           avg(score) AS mean_score, avg(is_churned) AS churn_rate
    FROM scored_labels GROUP BY ALL
)
SELECT * FROM bands
JOIN (SELECT model_name, avg((score - is_churned) ** 2) AS brier_score FROM scored_labels GROUP BY ALL)
    USING (model_name)
JOIN (
    SELECT model_name, sum(abs(mean_score - churn_rate) * customer_count) / sum(customer_count) AS calibration_error
    FROM bands GROUP BY ALL
) USING (model_name)
