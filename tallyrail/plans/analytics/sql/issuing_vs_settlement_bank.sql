WITH {{feeds}}
SELECT issuer.bank_id AS issuing_bank_id, settlement_bank_id, issuer.bank_name AS issuing_bank,
       settler.bank_name AS settlement_bank, count(*) AS transaction_count,
       (sum(amount) FILTER (status = 'SUCCESS'))::DECIMAL(22, 2) AS gmv
FROM p
JOIN cards USING (card_id)
JOIN merchants USING (merchant_id)
JOIN banks issuer ON issuer.bank_id = cards.bank_id
JOIN banks settler ON settler.bank_id = settlement_bank_id
WHERE transaction_type = 'CARD'
GROUP BY 1, 2, 3, 4
