-- uses: checked_booking_feed
SELECT DISTINCT message_id, booking_id, customer_id,
       CASE WHEN breaks_schema THEN 'schema' WHEN nights <= 0 THEN 'date_order' WHEN nights > 30 THEN 'nights'
            ELSE 'accepted' END AS outcome
FROM checked_booking_feed
