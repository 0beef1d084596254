-- uses: absences
SELECT job_category, year(last_stay_date)::INT AS first_stay_year, count(*) AS new_guests,
       count(*) FILTER (return_date - last_stay_date <= 365) AS returned_guests,
       avg(days_away) FILTER (return_date - last_stay_date <= 365) AS avg_days_to_return,
       100 * returned_guests / new_guests AS return_pct
FROM (SELECT * FROM absences QUALIFY last_stay_date = min(last_stay_date) OVER (PARTITION BY customer_id))
WHERE DATE '2024-12-31' - last_stay_date >= 365
GROUP BY job_category, first_stay_year
