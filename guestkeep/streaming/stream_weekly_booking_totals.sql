SELECT date_trunc('week', check_in_date)::DATE AS week_start, status, count(*) AS booking_count,
       coalesce(sum(amount_spent::DECIMAL(18, 2)), 0)::DOUBLE AS total_amount
FROM (
    SELECT * FROM booking_feed WHERE booking_id IS NOT NULL AND check_in_date IS NOT NULL AND status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY message_id DESC) = 1
)
GROUP BY ALL
