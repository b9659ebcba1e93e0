WITH texts AS (SELECT 'document' AS side, doc_id AS id, text FROM documents),
{{hashed_tokens}}
SELECT doc_id, coalesce(n_tokens, 0)::INT AS n_tokens, coalesce(n_nonzero, 0)::INT AS n_nonzero,
       coalesce(vector, [0::DOUBLE FOR i IN range(384)]) AS embedding
FROM documents LEFT JOIN dense ON id = doc_id
