-- uses: master_dataset
SELECT customer_id, is_churned,
       * EXCLUDE (customer_id, is_churned, job_category, value_tier)
         REPLACE (coalesce(engagement_score, 0) AS engagement_score),
       dense_rank() OVER (ORDER BY job_category)::INT - 1 AS job_category_encoded,
       dense_rank() OVER (ORDER BY value_tier)::INT - 1 AS value_tier_encoded
FROM master_dataset
