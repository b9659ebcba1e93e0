SELECT state_code, count(DISTINCT transaction_id) AS transaction_count
FROM payments
WHERE transaction_ts >= '2026-04-01' AND transaction_ts < '2026-07-01'
GROUP BY state_code
