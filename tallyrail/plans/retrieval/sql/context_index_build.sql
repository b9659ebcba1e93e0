WITH {{context_corpus}},
texts AS (SELECT 'document' AS side, doc_id AS id, text FROM corpus),
{{hashed_tokens}}
SELECT doc_id, doc_type, title, text AS content, coalesce(vector, [0::DOUBLE FOR i IN range(384)]) AS embedding
FROM corpus LEFT JOIN dense ON id = doc_id
