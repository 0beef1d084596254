WITH stays AS (
    SELECT *, unnest([DATE '2023-12-31', DATE '2024-12-31']) AS tiered_on
    FROM customers JOIN segment_rules USING (job_category) JOIN bookings USING (customer_id)
    WHERE status = 'Checked-Out'
), totals AS (
    SELECT tiered_on, customer_id, sum(amount_spent::DECIMAL(18, 2)) AS exact, exact::DOUBLE AS spent
    FROM stays WHERE check_in_date <= tiered_on GROUP BY tiered_on, customer_id
), tiered AS (
    SELECT *, CASE WHEN spent <= quantile_cont(spent, 0.25) OVER same_day THEN 'Low'
                   WHEN spent <= quantile_cont(spent, 0.5) OVER same_day THEN 'Medium'
                   WHEN spent <= quantile_cont(spent, 0.75) OVER same_day THEN 'High'
                   ELSE 'VIP' END AS tier
    FROM totals WINDOW same_day AS (PARTITION BY tiered_on)
)
SELECT coalesce(earlier.tier, 'New') AS from_tier, later.tier AS to_tier, count(*) AS customer_count,
       sum(later.exact - coalesce(earlier.exact, 0))::DOUBLE AS added_spent
FROM (SELECT * FROM tiered WHERE year(tiered_on) = 2024) AS later
LEFT JOIN (SELECT * FROM tiered WHERE year(tiered_on) = 2023) AS earlier USING (customer_id)
GROUP BY ALL
