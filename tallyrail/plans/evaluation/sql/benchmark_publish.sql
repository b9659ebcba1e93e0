WITH {{items}}
SELECT category, count(*) AS n_items, count(*) FILTER (expected_reject) AS n_expected_reject,
       count(gold_sql) AS n_with_gold, count(*) FILTER (len(wanted) > 0) AS n_labelled, count(depends_on) AS n_dependent
FROM items
GROUP BY category
