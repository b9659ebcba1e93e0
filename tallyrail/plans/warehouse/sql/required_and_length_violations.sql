WITH {{cells}},
lengths (column_name, max_length) AS (
    VALUES ('state_code', 2), ('state_name', 50), ('region', 20), ('bank_name', 100), ('bank_code', 10),
           ('bank_type', 20), ('category_name', 50), ('category_group', 30), ('full_name', 100), ('email', 120),
           ('phone', 15), ('user_segment', 20), ('merchant_name', 120), ('card_type', 10), ('card_network', 15),
           ('currency', 3), ('transaction_type', 10), ('status', 10), ('reason', 50))
SELECT DISTINCT table_name, row_key, column_name, if(cell IS NULL, 'null', 'too_long') AS violation
FROM cells LEFT JOIN lengths USING (column_name)
WHERE cell IS NULL AND table_name || '.' || column_name NOT IN ('payments.card_id', 'disputes.resolved_date')
   OR length(cell) > if(table_name = 'disputes' AND column_name = 'status', 15, max_length)
