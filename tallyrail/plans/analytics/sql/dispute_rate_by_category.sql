WITH {{feeds}}
SELECT category_name,
       count(DISTINCT transaction_id) FILTER (p.status = 'SUCCESS') AS success_count,
       count(dispute_id) AS dispute_count,
       ((2000000 * dispute_count + success_count) // nullif(2 * success_count, 0) * 0.0001)::DECIMAL(18, 4)
           AS dispute_rate_pct
FROM p
JOIN merchants USING (merchant_id)
JOIN merchant_categories USING (category_id)
LEFT JOIN d USING (transaction_id)
GROUP BY category_name
