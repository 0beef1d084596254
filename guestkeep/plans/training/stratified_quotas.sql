-- uses: churn_labels
SELECT unnest(['train', 'val', 'test']) AS split,
       unnest([train, val, held - val]) AS customer_count,
       unnest([train_active, val_active, active - train_active - val_active]) AS active_count
FROM (
    SELECT count(*) AS size, count(*) FILTER (is_churned = 0) AS active,
           3 * size // 5 AS train, (2 * train * active + size) // greatest(2 * size, 1) AS train_active,
           size - train AS held, held // 2 AS val,
           (2 * val * (active - train_active) + held) // greatest(2 * held, 1) AS val_active
    FROM churn_labels
)
