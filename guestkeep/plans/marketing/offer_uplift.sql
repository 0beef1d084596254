SELECT job_category, count(*) FILTER (kind = 'offered') AS offered_guests, count(*) FILTER (kind = 'holdout') AS holdout_guests,
    count(*) FILTER (kind = 'mixed') AS mixed_guests, count(*) FILTER (kind = 'offered' AND returned) AS offered_returned,
    count(*) FILTER (kind = 'holdout' AND returned) AS holdout_returned,
    offered_returned / nullif(offered_guests, 0) AS offered_rate, holdout_returned / nullif(holdout_guests, 0) AS holdout_rate,
    offered_rate - holdout_rate AS uplift, uplift * offered_guests AS extra_guests,
    sqrt(offered_rate * (1 - offered_rate) / offered_guests + holdout_rate * (1 - holdout_rate) / holdout_guests) AS standard_error
FROM customers JOIN (
    SELECT picked.customer_id, if(count(DISTINCT kind) = 2, 'mixed', min(kind)) AS kind, count(booking_id) > 0 AS returned
    FROM (
        SELECT customer_id, offered_at::DATE AS day, 'offered' AS kind FROM campaign_offers
        UNION SELECT customer_id, held_out_at::DATE, 'holdout' FROM campaign_holdouts
    ) picked LEFT JOIN bookings
        ON bookings.customer_id = picked.customer_id AND status = 'Checked-Out' AND check_in_date - day BETWEEN 0 AND 30
    WHERE day IS NOT NULL GROUP BY picked.customer_id
) USING (customer_id)
GROUP BY job_category
