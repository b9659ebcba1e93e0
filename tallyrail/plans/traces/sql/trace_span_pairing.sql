WITH {{trace_events}},
paired AS (
    SELECT *, lead(if(event = 'node_start', NULL, {kind: event, line: line_no, ms: elapsed_ms}))
                  OVER (PARTITION BY file_id, node ORDER BY line_no) AS ending
    FROM trace_events)
SELECT file_id, line_no AS start_line, node,
       CASE ending.kind WHEN 'node_end' THEN 'ok' WHEN 'node_error' THEN 'error' ELSE 'unfinished' END AS outcome,
       ending.line AS end_line, ending.ms AS elapsed_ms
FROM paired
WHERE event = 'node_start'
