-- uses: absences
WITH steps AS (
    SELECT step.job_category, step.days_away, count(*) AS at_risk,
           count(a.return_date) FILTER (a.days_away = step.days_away) AS returned,
           bool_and(step.days_away > churn_definition_days) AS counts_as_churned
    FROM (SELECT DISTINCT job_category, days_away FROM absences WHERE return_date IS NOT NULL) AS step
    JOIN absences AS a ON a.job_category = step.job_category AND a.days_away >= step.days_away
    GROUP BY step.job_category, step.days_away
)
SELECT job_category, days_away, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY job_category ORDER BY days_away) AS still_away_share,
       counts_as_churned
FROM steps
