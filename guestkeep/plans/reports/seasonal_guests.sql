-- uses: churn_labels
WITH seasons AS (
    SELECT customer_id, month(check_in_date) % 12 // 3 AS season, count(*) AS stays,
           min(check_in_date) AS first_stay, max(check_in_date) AS last_stay
    FROM bookings WHERE status = 'Checked-Out' GROUP BY ALL
)
SELECT customer_id, is_churned, sum(stays)::BIGINT AS stay_count,
       ['winter', 'spring', 'summer', 'autumn'][first(season ORDER BY stays DESC, season) + 1] AS peak_season,
       max(stays) / stay_count AS peak_share,
       stay_count >= 3 AND max(last_stay) - min(first_stay) >= 300 AND 5 * max(stays) >= 4 * stay_count AS is_seasonal,
       is_seasonal AND is_churned = 1 AND peak_season <> 'winter' AS off_season_churn
FROM churn_labels JOIN seasons USING (customer_id)
GROUP BY customer_id, is_churned
