SELECT customer_id, job_category, age,
       coalesce(trunc((DATE '2024-12-31' - max(check_in_date)) + 0.5), 9999)::DOUBLE AS recency_days,
       count(*) FILTER (status = 'Checked-Out') AS frequency_total_bookings,
       count(*) FILTER (status = 'Cancelled') AS frequency_cancelled_bookings,
       count(*) FILTER (status = 'No-Show') AS frequency_noshow_bookings,
       coalesce(sum(amount_spent::DECIMAL(18, 2)) FILTER (status = 'Checked-Out'), 0)::DOUBLE AS monetary_total_spent,
       monetary_total_spent / greatest(frequency_total_bookings, 1) AS monetary_avg_per_booking,
       coalesce(max(amount_spent) FILTER (status = 'Checked-Out'), 0) AS monetary_max_booking,
       coalesce(sum(check_out_date - check_in_date) FILTER (status = 'Checked-Out'), 0)::BIGINT AS total_nights_stayed,
       total_nights_stayed / greatest(frequency_total_bookings, 1) AS avg_nights_per_stay,
       frequency_cancelled_bookings
           / (frequency_total_bookings + frequency_cancelled_bookings + frequency_noshow_bookings + 1e-3)
           AS cancellation_rate,
       monetary_total_spent / (total_nights_stayed + 1e-3) AS monetary_avg_per_night,
       frequency_total_bookings / 4 AS frequency_bookings_per_year
FROM customers LEFT JOIN bookings USING (customer_id)
GROUP BY customer_id, job_category, age
