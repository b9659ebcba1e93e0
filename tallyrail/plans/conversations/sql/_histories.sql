{{turns}},
histories AS (
    SELECT request_id, turn_no::INT AS turn_no, question,
           coalesce(list({question: question, sql_text: reply, row_count: coalesce(fetched_rows, 0),
                          explanation: explanation})
               OVER (PARTITION BY first_request_id ORDER BY turn_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
               []) AS history
    FROM turns)
