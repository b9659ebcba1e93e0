WITH periods (period_name, period_start, period_end) AS (
  VALUES ('last_quarter', DATE '2026-04-01', DATE '2026-07-01'), ('quarter_to_date', DATE '2026-07-01', DATE '2026-08-10'),
         ('last_30_days', DATE '2026-07-11', DATE '2026-08-10')),
disputed AS (SELECT transaction_id, count(DISTINCT dispute_id) AS n FROM disputes GROUP BY 1),
totals AS (
  SELECT period_name, region, period_start, period_end, count(*) AS volume,
         sum(amount) FILTER (status = 'SUCCESS') AS gmv, count(*) FILTER (status = 'SUCCESS') AS successes,
         coalesce(sum(n), 0) AS n_disputes, count(DISTINCT user_id) AS transacting_users
  FROM (SELECT DISTINCT * FROM payments) p LEFT JOIN disputed USING (transaction_id) LEFT JOIN states USING (state_code)
  JOIN periods ON transaction_ts >= period_start AND transaction_ts < period_end GROUP BY 1, 2, 3, 4)
SELECT period_name, region, period_start, period_end, volume, gmv::DECIMAL(22, 2) AS gmv,
       ((20000 * successes + volume) // (2 * volume) * 0.01)::DECIMAL(5, 2) AS success_rate_pct,
       (((2000000 * n_disputes + successes) // nullif(2 * successes, 0))::BIGINT * 0.0001)::DECIMAL(18, 4)
         AS dispute_rate_pct,
       transacting_users
FROM totals
