-- uses: scored_labels
WITH classes AS (
    SELECT model_name, report_row,
           coalesce(avg((is_churned = class)::INT) FILTER (predicted = class), 0) AS precision_score,
           coalesce(avg((predicted = class)::INT) FILTER (is_churned = class), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
           count(*) FILTER (is_churned = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class, unnest(['active', 'churned']) AS report_row FROM scored_labels)
    GROUP BY model_name, report_row
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro_avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted_avg', sum(precision_score * support) / sum(support),
       sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'accuracy', avg((predicted = is_churned)::INT) AS accuracy, accuracy, accuracy, count(*)
FROM scored_labels GROUP BY model_name
