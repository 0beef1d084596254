SELECT model_name, customer_id, score FROM outside_scores
WHERE score BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY model_name, customer_id ORDER BY scored_at DESC, score DESC) = 1
