-- uses: time_aware_split
SELECT split, job_category, count(*) AS customer_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY split) AS segment_pct
FROM time_aware_split JOIN customers USING (customer_id)
GROUP BY split, job_category
