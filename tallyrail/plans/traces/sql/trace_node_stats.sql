WITH {{trace_events}}
SELECT node, count(*) FILTER (event = 'node_start') AS n_started, count(*) FILTER (event = 'node_end') AS n_ended,
       count(*) FILTER (event = 'node_error') AS n_errors, avg(latency) AS mean_ms,
       list(latency ORDER BY latency NULLS LAST)[95 * (count(latency) - 1) // 100 + 1] AS p95_ms, max(latency) AS max_ms
FROM trace_events
GROUP BY node
