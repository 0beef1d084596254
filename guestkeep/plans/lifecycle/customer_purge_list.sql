SELECT customer_id, if(surviving > 0, 'held_back', 'purged') AS decision, last_check_in,
       coalesce(booked, 0) AS expired_bookings, coalesce(logged - surviving, 0) AS expired_logs,
       coalesce(surviving, 0) AS surviving_logs
FROM customers
LEFT JOIN (
    SELECT customer_id, count(*) AS booked, max(check_in_date) AS last_check_in FROM bookings GROUP BY ALL
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS logged, count(*) FILTER (logged_at >= TIMESTAMP '2020-01-02 12:00:00') AS surviving
    FROM support_logs GROUP BY ALL
) USING (customer_id)
WHERE customer_id NOT IN (SELECT customer_id FROM bookings WHERE check_in_date >= DATE '2020-01-03')
