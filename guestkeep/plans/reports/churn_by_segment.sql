-- uses: churn_labels
SELECT grouping(l.job_category) = 1 AS is_total, if(is_total, 'ALL', l.job_category) AS job_category,
       count(*) AS customer_count, count(*) FILTER (is_churned = 1) AS churned_count,
       round_even(1e4 * churned_count / nullif(customer_count, 0), 0) / 100 AS churn_pct
FROM churn_labels AS l
GROUP BY ROLLUP (l.job_category)
