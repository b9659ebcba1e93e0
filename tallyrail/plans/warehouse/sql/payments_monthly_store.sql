SELECT date_trunc('month', transaction_ts)::DATE AS month_start, count(*) AS payment_count,
       sum(amount)::DECIMAL(22, 2) AS amount_sum, min(transaction_id) AS min_id, max(transaction_id) AS max_id
FROM (SELECT DISTINCT * FROM payments)
GROUP BY 1
