-- uses: absences
SELECT customer_id, last_stay_date, job_category, last_stay_date + churn_definition_days + 1 AS churn_date,
       return_date, days_away
FROM absences
WHERE days_away > churn_definition_days
