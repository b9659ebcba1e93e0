SELECT (SELECT count(*) FROM users WHERE user_segment = 'Premium') AS premium_users,
       (SELECT count(DISTINCT dispute_id) FROM disputes WHERE status = 'OPEN') AS open_disputes,
       (SELECT count(*) FROM merchants) AS merchant_count,
       (SELECT count(DISTINCT transaction_id) FROM payments) AS transaction_count
