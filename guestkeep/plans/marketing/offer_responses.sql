SELECT DISTINCT offer_id, o.customer_id, offered_at::DATE AS offer_date, booking_id, check_in_date, amount_spent
FROM campaign_offers AS o JOIN bookings AS b
    ON b.customer_id = o.customer_id AND check_in_date BETWEEN offered_at::DATE AND offered_at::DATE + 30
WHERE status = 'Checked-Out'
