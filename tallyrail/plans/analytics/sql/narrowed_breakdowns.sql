WITH {{feeds}},
shares AS (
    SELECT 'rail_volume' AS topic, transaction_type AS group_value, 1::DECIMAL(12, 2) AS share, 'UPI' AS wanted FROM p
    UNION ALL
    SELECT 'group_gmv', category_group, amount, 'Essential'
    FROM p JOIN merchants USING (merchant_id) JOIN merchant_categories USING (category_id) WHERE status = 'SUCCESS'
    UNION ALL
    SELECT 'dispute_status', status, 1, 'OPEN' FROM d
    UNION ALL
    SELECT 'state_volume', state_code, 1, 'KA'
    FROM p WHERE transaction_ts >= '2026-04-01' AND transaction_ts < '2026-07-01')
SELECT topic, 1 AS turn_no, group_value, sum(share)::DECIMAL(22, 2) AS metric_value FROM shares GROUP BY ALL
UNION ALL
SELECT topic, 2, group_value, sum(share)::DECIMAL(22, 2) FROM shares WHERE group_value = wanted GROUP BY ALL
