WITH stay_days AS (
    SELECT DISTINCT customer_id, check_in_date AS last_stay_date FROM bookings
    WHERE status = 'Checked-Out' AND check_in_date <= DATE '2024-12-31'
)
SELECT customer_id, last_stay_date, job_category, churn_definition_days,
       lead(last_stay_date) OVER (PARTITION BY customer_id ORDER BY last_stay_date) AS return_date,
       (coalesce(return_date, DATE '2024-12-31') - last_stay_date)::INT AS days_away
FROM stay_days JOIN customers USING (customer_id) JOIN segment_rules USING (job_category)
