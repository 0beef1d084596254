-- uses: booking_message_faults
WITH winners AS (
    SELECT * EXCLUDE (message_id, batch_date, sent_at, fault) FROM booking_message_faults
    WHERE fault IS NULL AND booking_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY message_id DESC) = 1
), changes AS (
    FROM winners EXCEPT FROM bookings
)
SELECT *, if(booking_id IN (SELECT booking_id FROM bookings), 'updated', 'inserted') AS merge_action FROM changes
UNION ALL SELECT *, 'unchanged' FROM bookings ANTI JOIN changes USING (booking_id)
