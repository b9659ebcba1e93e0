WITH {{row_differences}}
SELECT run_label, item_id, len(gold_rows)::INT AS gold_count, len(agent_rows)::INT AS agent_count,
       if(gold_count > 50, 'subset', 'exact') AS match_mode, is_match
FROM compared
WHERE gold_rows IS NOT NULL AND agent_rows IS NOT NULL
