WITH texts AS (SELECT 'document' AS side, doc_id AS id, text FROM documents),
{{hashed_tokens}}
SELECT token, bucket, sign, count(*) AS occurrences, count(DISTINCT id) AS n_documents FROM hashed_tokens GROUP BY ALL
