-- uses: scored_labels
SELECT model_name, actual, guess AS predicted,
       count(*) FILTER (is_churned = actual AND pairs.predicted = guess) AS customer_count
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS guess FROM scored_labels) AS pairs
GROUP BY model_name, actual, guess
