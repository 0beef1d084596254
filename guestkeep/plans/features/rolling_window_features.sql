SELECT c.customer_id, window_days,
       count(*) FILTER (status = 'Checked-Out') AS completed_count,
       count(*) FILTER (status = 'Cancelled') AS cancelled_count,
       count(*) FILTER (status = 'No-Show') AS noshow_count,
       coalesce(sum(amount_spent::DECIMAL(18, 2)) FILTER (status = 'Checked-Out'), 0)::DOUBLE AS total_spent,
       coalesce(sum(check_out_date - check_in_date) FILTER (status = 'Checked-Out'), 0)::BIGINT AS total_nights
FROM (SELECT customer_id, unnest([30, 90, 180, 365]) AS window_days FROM customers) AS c
LEFT JOIN bookings AS b
    ON b.customer_id = c.customer_id AND DATE '2024-12-31' - check_in_date BETWEEN 0 AND window_days - 1
GROUP BY ALL
