-- uses: churn_labels
SELECT customer_id, job_category, last_booking_date, message_id, check_in_date AS return_date,
       (check_in_date - last_booking_date)::INT AS days_away
FROM churn_labels JOIN booking_feed USING (customer_id)
WHERE is_churned = 1 AND status = 'Checked-Out' AND check_in_date > last_booking_date
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY message_id) = 1
