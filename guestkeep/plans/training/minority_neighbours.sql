-- uses: model_features
WITH minority AS (
    SELECT customer_id, list_value(*COLUMNS(* EXCLUDE (customer_id, is_churned)))::DOUBLE[] AS features
    FROM model_features
    QUALIFY is_churned = (avg(is_churned) OVER () <= 0.5)::INT
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY distance, neighbour_id)::INT AS neighbour_rank,
       neighbour_id, distance
FROM (
    SELECT one.customer_id, other.customer_id AS neighbour_id, list_distance(one.features, other.features) AS distance
    FROM minority AS one JOIN minority AS other ON one.customer_id <> other.customer_id
)
QUALIFY neighbour_rank <= 5
