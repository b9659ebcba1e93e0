WITH questions AS (SELECT item_id AS id, text FROM benchmark),
corpus AS (FROM documents),
{{hits}}
SELECT question_id::BIGINT AS item_id, rank_no, doc_id, similarity FROM hits WHERE rank_no <= 8
