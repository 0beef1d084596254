WITH days AS (
    SELECT customer_id, check_in_date,
           count(*) FILTER (status = 'Checked-Out') AS stays,
           sum(amount_spent::DECIMAL(18, 2)) FILTER (status = 'Checked-Out') AS spent,
           count(*) FILTER (status IN ('Cancelled', 'No-Show')) AS lost
    FROM bookings GROUP BY ALL
), history AS (
    SELECT d.customer_id, d.check_in_date,
           min(d.check_in_date - e.check_in_date) FILTER (e.stays > 0)::INT AS days_since_previous_stay,
           coalesce(sum(e.stays) FILTER (d.check_in_date - e.check_in_date <= 365), 0)::BIGINT AS stays_365d,
           coalesce(sum(e.spent) FILTER (d.check_in_date - e.check_in_date <= 365), 0)::DOUBLE AS spent_365d,
           coalesce(sum(e.lost) FILTER (d.check_in_date - e.check_in_date <= 365), 0)::BIGINT AS lost_365d
    FROM days AS d LEFT JOIN days AS e ON e.customer_id = d.customer_id AND e.check_in_date < d.check_in_date
    GROUP BY ALL
)
SELECT booking_id, history.* FROM bookings JOIN history USING (customer_id, check_in_date)
