WITH {{trace_events}}
SELECT date_trunc('hour', written_ts) AS hour_start, node, count(*) FILTER (event = 'node_start') AS n_started,
       count(*) FILTER (event = 'node_end') AS n_ended, count(*) FILTER (event = 'node_error') AS n_errors,
       avg(latency) AS mean_ms, max(latency) AS max_ms
FROM trace_events
GROUP BY 1, 2
