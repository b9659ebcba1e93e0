WITH {{feeds}},
labelled AS (
    SELECT unnest(['total', 'rail', 'region', 'category', 'category_group', 'settlement_bank', 'issuing_bank',
                   'segment', 'quarter']) AS dimension,
           unnest(['all', transaction_type, region, category_name, category_group, settler.bank_name, issuer.bank_name,
                   user_segment, year(transaction_ts) || '-Q' || quarter(transaction_ts)]) AS group_value,
           status, amount, (SELECT count(*) FROM d WHERE d.transaction_id = p.transaction_id) AS n_disputes
    FROM p
    LEFT JOIN states ON states.state_code = p.state_code
    LEFT JOIN merchants USING (merchant_id)
    LEFT JOIN merchant_categories USING (category_id)
    LEFT JOIN banks settler ON settler.bank_id = settlement_bank_id
    LEFT JOIN cards USING (card_id)
    LEFT JOIN banks issuer ON issuer.bank_id = cards.bank_id
    LEFT JOIN users ON users.user_id = p.user_id),
totals AS (
    SELECT dimension, group_value, count(*) AS volume, count(*) FILTER (status = 'SUCCESS') AS ok,
           sum(amount) FILTER (status = 'SUCCESS') AS gmv, sum(n_disputes)::BIGINT AS n_disputes
    FROM labelled GROUP BY ALL)
SELECT dimension, group_value, volume, gmv::DECIMAL(22, 2) AS gmv,
       ((20000 * ok + volume) // (2 * volume) * 0.01)::DECIMAL(5, 2) AS success_rate_pct,
       ((2000000 * n_disputes + ok) // nullif(2 * ok, 0) * 0.0001)::DECIMAL(18, 4) AS dispute_rate_pct
FROM totals
