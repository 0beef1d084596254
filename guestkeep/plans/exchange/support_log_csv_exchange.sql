SELECT interaction_id, customer_id, logged_at, log_text FROM support_logs
