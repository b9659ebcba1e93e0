WITH {{histories}},
questions AS (SELECT request_id AS id, retrieval_text AS text FROM turns),
{{context_hits}},
contexts AS (
    SELECT question_id::BIGINT AS request_id,
           string_agg('[' || upper(doc_type) || ': ' || title || E']\n' || text, E'\n\n' ORDER BY rank_no) AS context
    FROM context_hits WHERE rank_no <= 8 GROUP BY 1)
SELECT request_id,
       E'SCHEMA + GLOSSARY CONTEXT:\n' || coalesce(context, '') || E'\n\nCONVERSATION HISTORY:\n'
       || if(turn_no = 1, '(none -- this is the first question in the conversation)', array_to_string(
              ['Turn ' || i || ' question: ' || past.question || E'\nTurn ' || i || ' SQL: ' || past.sql_text
               FOR past, i IN history], E'\n\n'))
       || E'\n\nCURRENT QUESTION: ' || question AS prompt,
       length(prompt) AS prompt_chars
FROM histories LEFT JOIN contexts USING (request_id)
