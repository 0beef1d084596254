WITH guests AS (
    SELECT customer_id, job_category, churn_definition_days,
           DATE '2023-12-31' - max(check_in_date) FILTER (year(check_in_date) <= 2023) AS absence,
           bool_or(year(check_in_date) = 2024) AS returned
    FROM customers JOIN segment_rules USING (job_category) JOIN bookings USING (customer_id)
    WHERE status = 'Checked-Out'
    GROUP BY ALL
)
SELECT rule_name, job_category, count(*) AS customer_count, count(*) FILTER (flagged) AS flagged_count,
       count(*) FILTER (flagged AND returned) AS false_alarms,
       count(*) FILTER (NOT flagged AND NOT returned) AS missed_count,
       100 * false_alarms / nullif(flagged_count, 0) AS false_alarm_pct
FROM (
    SELECT *, 'flat_365' AS rule_name, absence > 365 AS flagged FROM guests
    UNION ALL SELECT *, 'segment', absence > churn_definition_days FROM guests
)
WHERE absence IS NOT NULL
GROUP BY rule_name, job_category
