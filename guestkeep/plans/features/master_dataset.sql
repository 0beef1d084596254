-- uses: churn_labels, rfm_features
SELECT is_churned, customer_id, job_category, age, recency_days, frequency_total_bookings,
       frequency_cancelled_bookings, frequency_noshow_bookings, cancellation_rate, monetary_total_spent,
       monetary_avg_per_booking, monetary_max_booking, monetary_avg_per_night, total_nights_stayed,
       avg_nights_per_stay, frequency_bookings_per_year,
       monetary_total_spent / (frequency_total_bookings + 1) AS avg_spend_per_booking,
       frequency_total_bookings / nullif(recency_days + 1, 0) AS engagement_score,
       CASE WHEN monetary_total_spent <= quantile_cont(monetary_total_spent, 0.25) OVER () THEN 'Low'
            WHEN monetary_total_spent <= quantile_cont(monetary_total_spent, 0.5) OVER () THEN 'Medium'
            WHEN monetary_total_spent <= quantile_cont(monetary_total_spent, 0.75) OVER () THEN 'High'
            ELSE 'VIP' END AS value_tier
FROM churn_labels JOIN rfm_features USING (customer_id, job_category)
