SELECT batch_date, count(*) AS rows_checked, count(*) FILTER (join_date IS NULL) AS join_date_failures,
       count(*) FILTER (bad_age) AS age_failures, count(*) FILTER (bad_segment) AS job_category_failures,
       count(*) FILTER (join_date IS NULL OR bad_age OR bad_segment) AS schema_failures,
       count(customer_id) - count(DISTINCT customer_id) AS duplicate_id_failures,
       CASE WHEN schema_failures > 0 THEN 'schema' WHEN duplicate_id_failures > 0 THEN 'duplicate_id'
            ELSE 'valid' END AS verdict
FROM (
    SELECT *, (age BETWEEN 18 AND 100) IS NOT TRUE AS bad_age,
           (job_category IN ('business_traveler', 'vacation_traveler', 'occasional_visitor')) IS NOT TRUE AS bad_segment
    FROM customer_feed
)
GROUP BY batch_date
