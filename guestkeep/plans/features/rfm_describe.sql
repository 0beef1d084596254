-- uses: rfm_features
SELECT feature, count(value) AS customer_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM (VALUES ('recency_days'), ('frequency_total_bookings'), ('monetary_total_spent')) AS features (feature)
LEFT JOIN (
    SELECT 'recency_days' AS feature, recency_days AS value FROM rfm_features
    UNION ALL SELECT 'frequency_total_bookings', frequency_total_bookings FROM rfm_features
    UNION ALL SELECT 'monetary_total_spent', monetary_total_spent FROM rfm_features
) USING (feature)
GROUP BY feature
