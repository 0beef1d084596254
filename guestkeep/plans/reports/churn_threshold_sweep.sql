-- uses: churn_labels
SELECT job_category, threshold_days, bool_or(threshold_days = churn_threshold) AS is_current,
       count(*) AS customer_count, count(*) FILTER (days_since_last_booking > threshold_days) AS churned_count,
       100 * churned_count / customer_count AS churn_pct
FROM (SELECT *, unnest(list_distinct(range(30, 721, 30) || [churn_threshold]))::INT AS threshold_days FROM churn_labels)
GROUP BY job_category, threshold_days
