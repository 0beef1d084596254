-- uses: checked_booking_feed
SELECT sent_at::DATE AS sent_date, count(*) AS delivery_count, count(DISTINCT message_id) AS message_count,
       count(DISTINCT message_id) FILTER (batch_date - sent_at::DATE > 7) AS late_count,
       count(DISTINCT message_id) FILTER (breaks_schema OR nights NOT BETWEEN 1 AND 30) AS invalid_count,
       100 * invalid_count / message_count AS invalid_pct
FROM checked_booking_feed
GROUP BY sent_date
