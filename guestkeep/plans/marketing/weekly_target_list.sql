-- uses: current_scores, master_dataset
SELECT model_name, customer_id,
       row_number() OVER (PARTITION BY model_name ORDER BY score DESC, customer_id) AS risk_rank,
       score, job_category, value_tier, monetary_total_spent,
       CASE job_category WHEN 'business_traveler' THEN 'upgrade' WHEN 'vacation_traveler' THEN 'discount' END
           AS suggested_offer
FROM current_scores JOIN master_dataset USING (customer_id)
QUALIFY risk_rank <= ceil(count(*) OVER (PARTITION BY model_name) / 5)
