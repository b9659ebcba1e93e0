split_lines AS (
    SELECT DISTINCT file_id, line_no,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){10}') THEN
               [nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
                FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
           END AS f
    FROM file_lines
    WHERE file_name = 'payments.csv' AND line_no > 1 AND line_text <> ''),
typed_payments AS (
    SELECT file_id, line_no,
           if(f[1] SIMILAR TO '-?[0-9]+', try_cast(f[1] AS BIGINT), NULL) AS transaction_id,
           if(f[2] SIMILAR TO '-?[0-9]+', try_cast(f[2] AS BIGINT), NULL) AS user_id,
           if(f[3] SIMILAR TO '-?[0-9]+', try_cast(f[3] AS BIGINT), NULL) AS card_id,
           if(f[4] SIMILAR TO '-?[0-9]+', try_cast(f[4] AS BIGINT), NULL) AS merchant_id,
           f[5] AS state_code,
           if(f[6] SIMILAR TO '-?[0-9]{1,10}(\.[0-9]{1,2})?', try_cast(f[6] AS DECIMAL(12, 2)), NULL) AS amount,
           if(f IS NULL, NULL, coalesce(f[7], 'INR')) AS currency,
           f[8] AS transaction_type,
           f[9] AS status,
           if(f[10] SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d', try_cast(f[10] AS TIMESTAMP), NULL)
               AS transaction_ts,
           f IS NULL AS malformed,
           list_filter([
               if(f[1] IS NOT NULL AND transaction_id IS NULL, 'transaction_id', NULL),
               if(f[2] IS NOT NULL AND user_id IS NULL, 'user_id', NULL),
               if(f[3] IS NOT NULL AND card_id IS NULL, 'card_id', NULL),
               if(f[4] IS NOT NULL AND merchant_id IS NULL, 'merchant_id', NULL),
               if(f[6] IS NOT NULL AND amount IS NULL, 'amount', NULL),
               if(f[10] IS NOT NULL AND transaction_ts IS NULL, 'transaction_ts', NULL)
           ], lambda name: name IS NOT NULL) AS bad_columns
    FROM split_lines)
