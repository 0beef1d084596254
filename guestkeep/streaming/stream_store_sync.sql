WITH guests AS (
    SELECT * FROM (SELECT * FROM customer_feed UNION ALL BY NAME SELECT * FROM customers)
    WHERE customer_id IS NOT NULL AND join_date IS NOT NULL AND age IS NOT NULL AND length(job_category) <= 50
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY message_id DESC NULLS LAST) = 1
), loaded AS (
    SELECT customer_id FROM customers WHERE length(job_category) <= 50
), stays AS (
    SELECT * FROM (SELECT * FROM booking_feed UNION ALL BY NAME SELECT * FROM bookings SEMI JOIN loaded USING (customer_id))
    SEMI JOIN guests USING (customer_id)
    WHERE check_in_date IS NOT NULL AND check_out_date IS NOT NULL AND amount_spent IS NOT NULL AND num_adults IS NOT NULL
        AND num_children IS NOT NULL AND length(room_type) <= 50 AND length(booking_channel) <= 50 AND length(status) <= 20
        AND length(coalesce(special_requests, '')) <= 100
    QUALIFY row_number() OVER (
        PARTITION BY booking_id, if(booking_id IS NULL, message_id, NULL) ORDER BY message_id DESC NULLS LAST) = 1
), notes AS (
    SELECT *
    FROM (SELECT * FROM support_log_feed UNION ALL BY NAME SELECT * FROM support_logs SEMI JOIN loaded USING (customer_id))
    SEMI JOIN guests USING (customer_id) WHERE log_text IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY interaction_id, if(interaction_id IS NULL, message_id, NULL) ORDER BY message_id DESC NULLS LAST) = 1
)
SELECT customer_id, job_category, age, count(status) AS booking_count, count(noted_at) AS log_count,
    max(noted_at) AS last_log_at, max(check_in_date) FILTER (status = 'Checked-Out') AS last_booking_date,
    coalesce(sum(round(amount_spent * 100)::BIGINT) FILTER (status = 'Checked-Out'), 0)::DOUBLE / 100 AS total_spent
FROM guests JOIN (
    SELECT customer_id, check_in_date, amount_spent, status FROM stays
    UNION ALL BY NAME SELECT customer_id, coalesce(logged_at, sent_at) AS noted_at FROM notes
) USING (customer_id)
GROUP BY ALL
