WITH expected AS (
    SELECT DISTINCT run_label, item_id, retrieved_titles, unnest(expected_titles) AS title FROM eval_records)
SELECT run_label, title, count(*) AS n_expected,
       count(*) FILTER (list_contains(retrieved_titles, title) IS NOT TRUE) AS n_missed,
       title IN (SELECT title FROM context_docs) AS in_corpus
FROM expected
WHERE title IS NOT NULL
GROUP BY run_label, title
