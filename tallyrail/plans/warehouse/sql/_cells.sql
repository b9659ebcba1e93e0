-- Every stored cell as text, with its row's key and the whole row.
stored_rows AS (
    SELECT 'states' AS table_name, state_code AS row_key, to_json(t) AS whole_row FROM states t
    UNION ALL SELECT 'banks', bank_id::VARCHAR, to_json(t) FROM banks t
    UNION ALL SELECT 'merchant_categories', category_id::VARCHAR, to_json(t) FROM merchant_categories t
    UNION ALL SELECT 'users', user_id::VARCHAR, to_json(t) FROM users t
    UNION ALL SELECT 'merchants', merchant_id::VARCHAR, to_json(t) FROM merchants t
    UNION ALL SELECT 'cards', card_id::VARCHAR, to_json(t) FROM cards t
    UNION ALL SELECT 'payments', transaction_id::VARCHAR, to_json(t) FROM payments t
    UNION ALL SELECT 'disputes', dispute_id::VARCHAR, to_json(t) FROM disputes t),
cells AS (
    SELECT *, json_extract_string(whole_row, '$.' || column_name) AS cell
    FROM (SELECT *, unnest(json_keys(whole_row)) AS column_name, generate_subscripts(json_keys(whole_row), 1) AS ordinal
          FROM stored_rows))
