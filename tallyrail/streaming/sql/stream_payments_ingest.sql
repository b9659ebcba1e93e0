SELECT DISTINCT * REPLACE (coalesce(currency, 'INR') AS currency),
       CASE WHEN user_id IS NULL OR merchant_id IS NULL OR state_code IS NULL OR amount IS NULL
              OR transaction_type IS NULL OR status IS NULL OR transaction_ts IS NULL THEN 'missing_value'
            WHEN user_id NOT IN (SELECT user_id FROM users) OR merchant_id NOT IN (SELECT merchant_id FROM merchants)
              OR state_code NOT IN (SELECT state_code FROM states)
              OR card_id IS NOT NULL AND card_id NOT IN (SELECT card_id FROM cards) THEN 'orphan'
            ELSE 'stored' END AS outcome
FROM payments
