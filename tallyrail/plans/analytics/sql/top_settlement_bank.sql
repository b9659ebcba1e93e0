WITH {{feeds}}
SELECT bank_name, count(*) AS txn_count
FROM p JOIN merchants USING (merchant_id) JOIN banks ON bank_id = settlement_bank_id
GROUP BY bank_name
ORDER BY txn_count DESC, bank_name
LIMIT 1
