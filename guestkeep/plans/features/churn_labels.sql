SELECT customer_id, job_category,
       max(check_in_date) AS last_booking_date,
       (DATE '2024-12-31' - last_booking_date)::INT AS days_since_last_booking,
       churn_definition_days AS churn_threshold,
       (days_since_last_booking > churn_threshold)::INT AS is_churned
FROM customers JOIN segment_rules USING (job_category) JOIN bookings USING (customer_id)
WHERE status = 'Checked-Out'
GROUP BY customer_id, job_category, churn_definition_days
