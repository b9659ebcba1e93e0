SELECT 'reason' AS dimension, reason AS group_value, count(DISTINCT dispute_id) AS dispute_count
FROM disputes GROUP BY reason
UNION ALL
SELECT 'status', status, count(DISTINCT dispute_id) FROM disputes GROUP BY status
