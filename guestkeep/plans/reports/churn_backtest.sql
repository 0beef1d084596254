WITH month_ends AS (
    SELECT last_day(DATE '2020-12-01' + to_months(n::INT)) AS month_end FROM range(49) AS months (n)
), states AS (
    SELECT month_end, customer_id, job_category, month_end - max(check_in_date) > churn_definition_days AS churned
    FROM customers JOIN segment_rules USING (job_category) JOIN bookings USING (customer_id)
    JOIN month_ends ON check_in_date <= month_end
    WHERE status = 'Checked-Out'
    GROUP BY month_end, customer_id, job_category, churn_definition_days
)
SELECT month_end, job_category, count(*) AS customer_count, count(*) FILTER (churned) AS churned_count,
       count(*) FILTER (churned AND NOT was_churned) AS newly_churned,
       count(*) FILTER (was_churned AND NOT churned) AS won_back
FROM (SELECT *, lag(churned, 1, false) OVER (PARTITION BY customer_id ORDER BY month_end) AS was_churned FROM states)
WHERE year(month_end) > 2020
GROUP BY ALL
