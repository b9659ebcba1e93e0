WITH {{feeds}}
SELECT category_group, count(*) AS transaction_count, (sum(amount) FILTER (status = 'SUCCESS'))::DECIMAL(22, 2) AS gmv
FROM p JOIN merchants USING (merchant_id) JOIN merchant_categories USING (category_id)
GROUP BY category_group
