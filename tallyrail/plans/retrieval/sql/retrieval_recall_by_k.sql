WITH {{items}},
questions AS (SELECT item_id AS id, question AS text FROM items WHERE len(wanted) > 0),
{{context_hits}},
retrieved AS (
    SELECT question_id::BIGINT AS item_id, list(title ORDER BY rank_no) AS titles
    FROM context_hits WHERE rank_no <= 8 GROUP BY 1),
recalls AS (
    SELECT k, (2000 * len([t FOR t IN wanted IF list_contains(titles[1:k], t)]) + len(wanted))
                  // (2 * len(wanted)) AS thousandths
    FROM range(1, 9) ks (k) LEFT JOIN items ON len(wanted) > 0 LEFT JOIN retrieved USING (item_id))
SELECT k::INT AS top_k, count(thousandths) AS n_items,
       ((2 * sum(thousandths)::BIGINT + n_items) // nullif(2 * n_items, 0) * 0.001)::DECIMAL(4, 3) AS mean_recall
FROM recalls
GROUP BY k
