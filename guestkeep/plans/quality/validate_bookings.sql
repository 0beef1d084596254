-- uses: checked_booking_feed
SELECT batch_date, count(*) AS rows_checked, count(*) FILTER (breaks_schema) AS schema_failures,
       count(*) FILTER (nights <= 0) AS date_order_failures,
       count(booking_id) - count(DISTINCT booking_id) AS duplicate_id_failures,
       count(*) FILTER (nights NOT BETWEEN 1 AND 30) AS nights_failures,
       CASE WHEN schema_failures > 0 THEN 'schema' WHEN date_order_failures > 0 THEN 'date_order'
            WHEN duplicate_id_failures > 0 THEN 'duplicate_id' WHEN nights_failures > 0 THEN 'nights'
            ELSE 'valid' END AS verdict
FROM checked_booking_feed
GROUP BY batch_date
