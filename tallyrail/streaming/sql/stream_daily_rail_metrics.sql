SELECT transaction_ts::DATE AS payment_day, transaction_type, count(*) AS volume,
       (sum(amount) FILTER (status = 'SUCCESS'))::DECIMAL(22, 2) AS gmv,
       ((20000 * count(*) FILTER (status = 'SUCCESS') + volume) // (2 * volume) * 0.01)::DECIMAL(5, 2)
           AS success_rate_pct
FROM (SELECT DISTINCT * FROM payments)
WHERE transaction_ts IS NOT NULL
GROUP BY 1, 2
