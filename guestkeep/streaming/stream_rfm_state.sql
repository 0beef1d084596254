SELECT customer_id, max(check_in_date) AS last_check_in,
       max(check_in_date) FILTER (status = 'Checked-Out') AS last_stay_date,
       count(*) FILTER (status = 'Checked-Out') AS completed_count,
       count(*) FILTER (status = 'Cancelled') AS cancelled_count,
       count(*) FILTER (status = 'No-Show') AS noshow_count,
       coalesce(sum(amount_spent::DECIMAL(18, 2)) FILTER (status = 'Checked-Out'), 0)::DOUBLE AS total_spent,
       coalesce(max(amount_spent) FILTER (status = 'Checked-Out'), 0) AS max_spent,
       coalesce(sum(check_out_date - check_in_date) FILTER (status = 'Checked-Out'), 0)::BIGINT AS total_nights
FROM bookings
GROUP BY customer_id
