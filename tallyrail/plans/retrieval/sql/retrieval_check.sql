WITH questions AS (SELECT DISTINCT question AS id, question AS text FROM eval_records),
{{context_hits}},
best AS (
    SELECT *, trim(regexp_replace(text, '[\s\pZ\x0b\x85]+', ' ', 'g')) AS line FROM context_hits WHERE rank_no <= 3)
SELECT question_id AS question, rank_no, doc_id, doc_type, title, similarity,
       if(length(line) <= 90, line, regexp_replace(line[1:87], '[^ ]*$', '') || '...') AS preview
FROM best
