WITH {{typed_payments}},
target AS (SELECT DISTINCT * REPLACE (coalesce(currency, 'INR') AS currency) FROM payments),
updates AS (
    SELECT * EXCLUDE (file_id, line_no, malformed, bad_columns)
    FROM typed_payments
    WHERE transaction_id IS NOT NULL AND len(bad_columns) = 0
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_id DESC, line_no DESC) = 1),
changes AS (FROM updates EXCEPT FROM target)
SELECT *, if(transaction_id IN (SELECT transaction_id FROM target), 'updated', 'inserted') AS change_kind FROM changes
UNION ALL
SELECT *, 'unchanged' FROM target WHERE transaction_id NOT IN (SELECT transaction_id FROM changes)
