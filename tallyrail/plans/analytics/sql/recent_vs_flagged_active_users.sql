WITH marked AS (
    SELECT *, user_id IN (
        SELECT user_id FROM payments WHERE transaction_ts >= '2026-04-01' AND transaction_ts < '2026-07-01') AS paid
    FROM users)
SELECT user_segment, count(*) AS n_users, count(*) FILTER (is_active) AS flagged_users,
       count(*) FILTER (paid) AS transacting_users, count(*) FILTER (is_active AND paid) AS both_users
FROM marked
GROUP BY user_segment
