-- Needs questions (id, text) and corpus (doc_id, text).
texts AS (
    SELECT 'question' AS side, id::VARCHAR AS id, text FROM questions
    UNION ALL SELECT 'document', doc_id::VARCHAR, text FROM corpus),
{{hashed_tokens}},
hits AS (
    SELECT q.id AS question_id, c.id::BIGINT AS doc_id,
           round(list_dot_product(q.vector, c.vector), 9) + 0 AS similarity,
           row_number() OVER (PARTITION BY q.id ORDER BY similarity DESC, doc_id)::INT AS rank_no
    FROM (FROM dense WHERE side = 'question' AND norm > 0) q, (FROM dense WHERE side = 'document' AND norm > 0) c)
