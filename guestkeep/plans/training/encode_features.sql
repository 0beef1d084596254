-- uses: model_features, time_aware_split
-- The job fails unless train has every category, so codes fitted on all rows are the same.
SELECT customer_id, split, model_features.* EXCLUDE (customer_id)
FROM model_features JOIN time_aware_split USING (customer_id)
