-- uses: master_dataset
SELECT * FROM master_dataset ORDER BY customer_id LIMIT 10
