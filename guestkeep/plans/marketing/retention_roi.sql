-- uses: offer_responses
WITH spent AS (
    SELECT job_category, count(*) AS offer_count, coalesce(sum(incentive_cost::DECIMAL(18, 2)), 0) AS cost
    FROM (SELECT DISTINCT * FROM campaign_offers WHERE offered_at IS NOT NULL) JOIN customers USING (customer_id)
    GROUP BY ALL
), earned AS (
    SELECT job_category, count(DISTINCT customer_id) AS guests, sum(amount_spent::DECIMAL(18, 2)) AS revenue
    FROM (SELECT DISTINCT customer_id, booking_id, amount_spent FROM offer_responses) JOIN customers USING (customer_id)
    GROUP BY ALL
)
SELECT job_category, offer_count, cost::DOUBLE AS incentive_total, coalesce(guests, 0) AS saved_guests,
       coalesce(revenue, 0)::DOUBLE AS saved_revenue, (coalesce(revenue, 0) - cost)::DOUBLE AS net_return
FROM spent LEFT JOIN earned USING (job_category)
