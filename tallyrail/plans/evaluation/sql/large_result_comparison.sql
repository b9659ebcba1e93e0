WITH settled AS (SELECT DISTINCT * FROM payments WHERE status = 'SUCCESS'),
gold AS (SELECT region, amount, count(*) AS n FROM settled JOIN states USING (state_code) GROUP BY ALL),
candidate AS (
    SELECT region, amount, count(*) AS n
    FROM settled JOIN users USING (user_id) JOIN states ON states.state_code = users.state_code GROUP BY ALL)
SELECT coalesce(g.region, c.region) AS region, coalesce(g.amount, c.amount) AS amount,
       coalesce(g.n, 0) AS gold_times, coalesce(c.n, 0) AS candidate_times
FROM gold g FULL JOIN candidate c ON g.region = c.region AND g.amount IS NOT DISTINCT FROM c.amount
WHERE gold_times <> candidate_times
