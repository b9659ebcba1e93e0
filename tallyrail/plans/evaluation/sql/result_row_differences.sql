WITH {{row_differences}}
SELECT row_differences.*
FROM row_differences JOIN records USING (run_label, item_id)
WHERE gold_rows IS NOT NULL AND agent_rows IS NOT NULL
