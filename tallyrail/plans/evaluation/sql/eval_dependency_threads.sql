WITH RECURSIVE records AS (SELECT DISTINCT run_label, item_id, depends_on, question, crash_error FROM eval_records),
chains AS (
    SELECT *, item_id AS root_item_id, 0 AS depth, []::VARCHAR[] AS history
    FROM records r
    WHERE NOT EXISTS (
        FROM records up WHERE up.run_label = r.run_label AND up.item_id = r.depends_on AND up.item_id < r.item_id)
    UNION ALL
    SELECT r.*, root_item_id, depth + 1, if(up.crash_error IS NULL, list_append(history, up.question), history)
    FROM chains up
    JOIN records r ON up.run_label = r.run_label AND up.item_id = r.depends_on AND up.item_id < r.item_id)
SELECT run_label, item_id, root_item_id, depth, len(history)::INT AS history_turns,
       concat_ws(' ', history[-2], history[-1], question) AS retrieval_text
FROM chains
