WITH {{feeds}},
opened AS (SELECT date_trunc('quarter', opened_date)::DATE AS quarter_start, count(*) AS n FROM d GROUP BY 1),
settled AS (
    SELECT date_trunc('quarter', transaction_ts)::DATE AS quarter_start, count(*) AS ok
    FROM p WHERE status = 'SUCCESS' GROUP BY 1)
SELECT quarter_start, coalesce(n, 0) AS dispute_count, coalesce(ok, 0) AS success_count,
       ((2000000 * dispute_count + ok) // (2 * ok) * 0.0001)::DECIMAL(18, 4) AS dispute_rate_pct
FROM opened FULL JOIN settled USING (quarter_start)
WHERE quarter_start IS NOT NULL
