WITH {{trace_events}},
starts AS (
    SELECT file_id, line_no AS start_line FROM trace_events WHERE event = 'node_start' AND node = 'retrieve_context')
SELECT e.file_id, start_line, string_agg(node, '>' ORDER BY line_no) FILTER (event = 'node_start') AS route,
       greatest(count(*) FILTER (event = 'node_start' AND node = 'generate_sql') - 1, 0)::INT AS retries,
       coalesce(sum(latency), 0) AS total_ms,
       CASE WHEN bool_or(event = 'node_error') THEN 'crash'
            WHEN bool_or(event = 'node_end' AND node = 'handle_failure') THEN 'fail'
            WHEN bool_or(event = 'node_end' AND node = 'summarize') THEN 'summarize' ELSE 'incomplete' END AS outcome
FROM trace_events e ASOF JOIN starts s ON e.file_id = s.file_id AND line_no >= start_line
GROUP BY e.file_id, start_line
