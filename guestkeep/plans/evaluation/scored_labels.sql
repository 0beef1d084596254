-- uses: current_scores, churn_labels
SELECT model_name, customer_id, job_category, score, is_churned, (score > 0.5)::INT AS predicted
FROM current_scores JOIN churn_labels USING (customer_id)
