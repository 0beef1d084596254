SELECT job_category, attribute_name, attribute_value, count(*) AS booking_count,
       count(DISTINCT customer_id) AS guest_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY job_category, attribute_name) AS share_pct,
       avg(check_out_date - check_in_date) AS avg_nights
FROM (
    SELECT *, unnest(['room_type', 'booking_channel', 'special_requests', 'status']) AS attribute_name,
           unnest([room_type, booking_channel, coalesce(special_requests, 'None'), status]) AS attribute_value
    FROM bookings JOIN customers USING (customer_id)
)
GROUP BY job_category, attribute_name, attribute_value
