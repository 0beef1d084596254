SELECT customer_id, count(lead) AS reservation_count, avg(lead) AS avg_lead_days, median(lead)::DOUBLE AS median_lead_days,
    count(*) FILTER (is_ahead) AS stays_ahead,
    coalesce(sum(round(amount_spent * 100)::BIGINT) FILTER (is_ahead), 0)::DOUBLE / 100 AS amount_ahead,
    min(check_in_date) FILTER (is_ahead) AS next_check_in
FROM customers LEFT JOIN (
    SELECT *, check_in_date - booked_at::DATE AS lead,
        check_in_date > DATE '2024-12-31' AND coalesce(status, 'Confirmed') = 'Confirmed' AS is_ahead
    FROM reservations LEFT JOIN (
        SELECT reservation_id, last(change.status ORDER BY change.set_at, place) AS status
        FROM (SELECT reservation_id, unnest(status_changes) AS change, generate_subscripts(status_changes, 1) AS place
            FROM reservations)
        WHERE change.status IS NOT NULL AND change.set_at <= TIMESTAMP '2024-12-31 12:00:00' GROUP BY reservation_id
    ) USING (reservation_id)
    WHERE booked_at <= TIMESTAMP '2024-12-31 12:00:00' AND lead >= 0
) USING (customer_id)
GROUP BY customer_id
