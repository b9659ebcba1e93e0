WITH {{turns}},
questions AS (SELECT request_id AS id, retrieval_text AS text FROM turns),
{{context_hits}}
SELECT question_id::BIGINT AS request_id, rank_no, doc_id, title, similarity FROM context_hits WHERE rank_no <= 8
