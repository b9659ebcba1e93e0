WITH {{feeds}},
totals AS (
    SELECT sum(amount) FILTER (status = 'SUCCESS') AS gmv, nullif(count(*), 0) AS n,
           count(*) FILTER (status = 'FAILED') AS failed, nullif(count(*) FILTER (status = 'SUCCESS'), 0) AS ok
    FROM p)
SELECT gmv::DECIMAL(22, 2) AS gmv,
       ((20000 * failed + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS failed_pct,
       ((2000000 * (SELECT count(*) FROM d) + ok) // (2 * ok) * 0.0001)::DECIMAL(18, 4) AS dispute_rate_pct
FROM totals
