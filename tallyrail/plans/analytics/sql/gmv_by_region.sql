WITH {{feeds}}
SELECT region, sum(amount)::DECIMAL(22, 2) AS gmv
FROM p JOIN states USING (state_code)
WHERE status = 'SUCCESS'
GROUP BY region
