SELECT region, count(*) AS active_users, row_number() OVER (ORDER BY count(*) DESC, region)::INT AS rank_no
FROM users JOIN states USING (state_code)
WHERE is_active
GROUP BY region
