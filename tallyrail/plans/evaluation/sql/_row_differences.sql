records AS (SELECT DISTINCT ON (run_label, item_id) * FROM eval_records),
result_rows AS (
    SELECT run_label, item_id, true AS is_gold, generate_subscripts(gold_rows, 1) AS row_no, unnest(gold_rows) AS cells
    FROM records
    UNION ALL
    SELECT run_label, item_id, false, generate_subscripts(agent_rows, 1), unnest(agent_rows) FROM records),
cell_values AS (
    SELECT run_label, item_id, is_gold, row_no,
           CASE WHEN cell.kind IN ('decimal', 'float') AND cell.val SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'
                THEN try_cast(cell.val AS DECIMAL(36, 18)) END AS exact,
           if(abs(exact) % 0.02 = 0.005, trunc(exact, 2), round(exact, 2))::DECIMAL(36, 2) AS half_even,
           coalesce('n:' || half_even, 't:' || cell.val, 'null') AS tagged
    FROM (SELECT *, unnest(cells) AS cell FROM result_rows)),
signatures AS (
    SELECT run_label, item_id, is_gold,
           coalesce(list(tagged ORDER BY tagged) FILTER (tagged IS NOT NULL), []) AS signature
    FROM result_rows LEFT JOIN cell_values USING (run_label, item_id, is_gold, row_no)
    GROUP BY run_label, item_id, is_gold, row_no),
row_differences AS (
    SELECT run_label, item_id, signature, (count(*) FILTER (is_gold))::INT AS gold_times,
           (count(*) FILTER (NOT is_gold))::INT AS agent_times
    FROM signatures JOIN records USING (run_label, item_id)
    GROUP BY run_label, item_id, signature
    HAVING if(max(len(gold_rows)) > 50, agent_times > gold_times, agent_times <> gold_times)),
compared AS (
    SELECT *, NOT EXISTS (FROM row_differences x WHERE x.run_label = r.run_label AND x.item_id = r.item_id) AS is_match
    FROM records r)
