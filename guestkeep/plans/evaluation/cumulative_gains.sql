-- uses: scored_labels
WITH sliced AS (
    SELECT *, ((row_number() OVER (PARTITION BY model_name ORDER BY score DESC, customer_id) - 1) * 10
                   // count(*) OVER (PARTITION BY model_name) + 1)::INT AS slice_no
    FROM scored_labels
)
SELECT DISTINCT model_name, slice_no, count(*) OVER own AS customer_count,
       sum(is_churned) OVER own::BIGINT AS churned_count, min(score) OVER own AS lowest_score,
       sum(is_churned) OVER so_far / greatest(sum(is_churned) OVER whole, 1) AS cumulative_recall,
       coalesce(avg(is_churned) OVER so_far / nullif(avg(is_churned) OVER whole, 0), 0) AS cumulative_lift
FROM sliced
WINDOW own AS (PARTITION BY model_name, slice_no), whole AS (PARTITION BY model_name),
       so_far AS (PARTITION BY model_name ORDER BY slice_no)
