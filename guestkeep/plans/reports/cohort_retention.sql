WITH stays AS (
    SELECT customer_id, job_category, check_in_date,
           date_trunc('quarter', min(check_in_date) OVER (PARTITION BY customer_id))::DATE AS cohort_start
    FROM bookings JOIN customers USING (customer_id)
    WHERE status = 'Checked-Out' AND check_in_date <= DATE '2024-12-31'
), cohorts AS (
    SELECT job_category, cohort_start, count(DISTINCT customer_id) AS cohort_size FROM stays GROUP BY ALL
)
SELECT job_category, cohort_start, date_diff('quarter', cohort_start, check_in_date)::INT AS quarters_since,
       count(DISTINCT customer_id) AS active_guests, cohort_size, 100 * active_guests / cohort_size AS retention_pct
FROM stays JOIN cohorts USING (job_category, cohort_start)
GROUP BY job_category, cohort_start, quarters_since, cohort_size
