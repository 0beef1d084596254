-- uses: offer_responses
SELECT offer_id, customer_id, min(check_in_date) AS first_check_in, min(check_in_date - offer_date)::INT AS days_to_stay
FROM offer_responses
GROUP BY ALL
