-- Shares are rounded half up in whole numbers, here and in the other statements: (2 * part + whole) // (2 * whole).
WITH {{feeds}}
SELECT transaction_type,
       ((20000 * count(*) FILTER (status = 'SUCCESS') + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2)
           AS success_rate_pct
FROM p
WHERE transaction_type IN ('UPI', 'CARD')
GROUP BY transaction_type
