SELECT category_group, count(*) AS merchant_count
FROM merchants JOIN merchant_categories USING (category_id)
GROUP BY category_group
