json_lines AS (
    SELECT DISTINCT file_id, line_no, written_ts, if(json_valid(line_text), line_text, NULL)::JSON AS doc
    FROM file_lines WHERE file_name LIKE '%.jsonl'),
trace_events AS (
    SELECT *, doc ->> '$.event' AS event, doc ->> '$.node' AS node,
           if(json_type(doc, '$.elapsed_ms') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), (doc ->> '$.elapsed_ms'), NULL)::DOUBLE
               AS elapsed_ms,
           if(event = 'node_start', NULL, elapsed_ms) AS latency
    FROM json_lines
    WHERE event IN ('node_start', 'node_end', 'node_error') AND json_type(doc, '$.node') = 'VARCHAR')
