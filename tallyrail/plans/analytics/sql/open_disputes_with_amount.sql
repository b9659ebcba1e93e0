WITH {{feeds}}
SELECT dispute_id, reason, amount FROM d JOIN p USING (transaction_id) WHERE d.status = 'OPEN'
