-- uses: master_dataset
SELECT column_name, column_value, count(*) AS customer_count,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value)::INT AS frequency_rank
FROM (
    SELECT 'is_churned' AS column_name, is_churned::VARCHAR AS column_value FROM master_dataset
    UNION ALL SELECT 'value_tier', value_tier FROM master_dataset
)
GROUP BY column_name, column_value
