-- uses: offer_responses
SELECT job_category, coalesce(o.offer_type, 'unknown') AS offer_type, count(DISTINCT offer_id) AS offer_count,
       count(DISTINCT customer_id) AS targeted_guests,
       count(DISTINCT customer_id) FILTER (booking_id IS NOT NULL) AS converted_guests,
       100 * converted_guests / targeted_guests AS conversion_pct
FROM campaign_offers AS o JOIN customers USING (customer_id) LEFT JOIN offer_responses USING (offer_id, customer_id)
WHERE offered_at IS NOT NULL
GROUP BY 1, 2
