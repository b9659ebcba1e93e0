WITH {{feeds}}
SELECT dispute_id, transaction_id, reason, d.status AS dispute_status, merchant_id, amount,
       (opened_date - transaction_ts::DATE)::INT AS days_to_dispute
FROM d JOIN p USING (transaction_id)
