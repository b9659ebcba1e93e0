WITH {{cells}}
SELECT table_name, column_name, cell AS key_value, count(*) AS n_rows, count(DISTINCT whole_row) AS n_versions
FROM cells
WHERE (ordinal = 1 OR column_name IN ('email', 'bank_code')) AND cell IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
