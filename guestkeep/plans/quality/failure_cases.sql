SELECT 'bookings' AS table_name, booking_id AS row_key, 'customer_id' AS column_name, 'greater_than' AS check_name,
       customer_id::VARCHAR AS failure_value
FROM bookings WHERE customer_id <= 0
UNION ALL SELECT 'bookings', booking_id, 'amount_spent', 'in_range', printf('%.2f', amount_spent)
FROM bookings WHERE amount_spent NOT BETWEEN 0 AND 5000
UNION ALL SELECT 'bookings', booking_id, 'num_adults', 'in_range', num_adults::VARCHAR
FROM bookings WHERE num_adults NOT BETWEEN 1 AND 10
UNION ALL SELECT 'bookings', booking_id, 'num_children', 'in_range', num_children::VARCHAR
FROM bookings WHERE num_children NOT BETWEEN 0 AND 10
UNION ALL SELECT 'bookings', booking_id, 'room_type', 'in_list', room_type
FROM bookings WHERE room_type NOT IN ('Queen Bed', 'King Bed', 'Suite')
UNION ALL SELECT 'bookings', booking_id, 'booking_channel', 'in_list', booking_channel
FROM bookings WHERE booking_channel NOT IN ('Direct Website', 'Agent', 'OTA (Portal)', 'Walk-in')
UNION ALL SELECT 'bookings', booking_id, 'status', 'in_list', status
FROM bookings WHERE status NOT IN ('Checked-Out', 'Cancelled', 'No-Show')
UNION ALL SELECT 'customers', customer_id::VARCHAR, 'age', 'in_range', age::VARCHAR
FROM customers WHERE age NOT BETWEEN 18 AND 100
UNION ALL SELECT 'customers', customer_id::VARCHAR, 'job_category', 'in_list', job_category
FROM customers WHERE job_category NOT IN ('business_traveler', 'vacation_traveler', 'occasional_visitor')
