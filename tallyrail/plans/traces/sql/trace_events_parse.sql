WITH {{trace_events}}
SELECT file_id, line_no, event, node, elapsed_ms,
       CASE WHEN json_type(doc, '$.output_keys') = 'ARRAY'
             AND list_has_all(['VARCHAR'], json_type(doc, '$.output_keys[*]'))
            THEN json_extract_string(doc, '$.output_keys[*]') END AS output_keys,
       if(length(preview) > 2000, preview[1:2000] || '...(truncated)', preview) AS output_preview,
       if(json_type(doc, '$.error') = 'VARCHAR', (doc ->> '$.error'), NULL) AS error
FROM (SELECT *, if(json_type(doc, '$.output_preview') = 'VARCHAR', (doc ->> '$.output_preview'), NULL) AS preview
      FROM trace_events)
