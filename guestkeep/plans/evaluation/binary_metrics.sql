-- uses: scored_labels
SELECT model_name, count(*) AS customer_count,
       coalesce(avg(is_churned) FILTER (predicted = 1), 0) AS precision_score,
       coalesce(avg(predicted) FILTER (is_churned = 1), 0) AS recall_score,
       coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
FROM scored_labels
GROUP BY model_name
