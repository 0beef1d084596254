SELECT customer_id, job_category, age, churn_definition_days AS churn_threshold,
       (DATE '2024-10-02' - max(check_in_date) FILTER (known AND completed))::INT AS days_since_last_booking,
       count(*) FILTER (known AND completed) AS completed_count,
       count(*) FILTER (completed AND DATE '2024-10-02' - check_in_date BETWEEN 0 AND 364) AS completed_last_year,
       count(*) FILTER (known AND status IN ('Cancelled', 'No-Show')) AS lost_count,
       sum(amount_spent::DECIMAL(18, 2)) FILTER (known AND completed)::DOUBLE AS total_spent,
       sum(check_out_date - check_in_date) FILTER (known AND completed)::BIGINT AS total_nights,
       (DATE '2024-12-31' - max(check_in_date) FILTER (completed) > churn_threshold)::INT AS will_churn
FROM customers JOIN segment_rules USING (job_category) JOIN (
    SELECT *, check_in_date <= DATE '2024-10-02' AS known, status = 'Checked-Out' AS completed
    FROM bookings WHERE check_in_date <= DATE '2024-12-31'
) USING (customer_id)
GROUP BY customer_id, job_category, age, churn_definition_days
HAVING days_since_last_booking <= churn_threshold
