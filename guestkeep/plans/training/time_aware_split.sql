-- uses: master_dataset
SELECT customer_id, is_churned, recency_days,
       row_number() OVER (ORDER BY recency_days DESC, customer_id) AS row_rank,
       CASE WHEN row_rank <= 3 * count(*) OVER () // 5 THEN 'train'
            WHEN row_rank <= 3 * count(*) OVER () // 5 + count(*) OVER () // 5 THEN 'val'
            ELSE 'test' END AS split
FROM master_dataset
