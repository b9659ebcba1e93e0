WITH {{cells}},
parents (column_name, parent_table) AS (
    VALUES ('state_code', 'states'), ('category_id', 'merchant_categories'), ('settlement_bank_id', 'banks'),
           ('bank_id', 'banks'), ('user_id', 'users'), ('card_id', 'cards'), ('merchant_id', 'merchants'),
           ('transaction_id', 'payments'))
SELECT table_name AS child_table, column_name AS child_column, cell AS missing_value, parent_table,
       count(DISTINCT row_key) AS n_rows
FROM cells JOIN parents USING (column_name)
WHERE ordinal > 1 AND cell IS NOT NULL
  AND NOT EXISTS (FROM stored_rows parent WHERE parent.table_name = parent_table AND parent.row_key = cell)
GROUP BY ALL
