items AS (
    SELECT *, [title FOR title IN coalesce(expected_titles, []) IF title IS NOT NULL] AS wanted
    FROM eval_records
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY run_label) = 1)
