WITH {{cells}},
lists (table_name, column_name, allowed) AS (
    VALUES ('states', 'region', ['North', 'South', 'East', 'West', 'Central', 'Northeast']),
           ('banks', 'bank_type', ['Public', 'Private', 'Payments Bank', 'NBFC']),
           ('merchant_categories', 'category_group', ['Essential', 'Discretionary']),
           ('users', 'user_segment', ['Retail', 'SME', 'Premium']),
           ('cards', 'card_type', ['CREDIT', 'DEBIT']),
           ('cards', 'card_network', ['VISA', 'MASTERCARD', 'RUPAY', 'AMEX']),
           ('payments', 'transaction_type', ['UPI', 'CARD', 'NEFT', 'IMPS']),
           ('payments', 'status', ['SUCCESS', 'FAILED', 'PENDING']),
           ('disputes', 'status', ['OPEN', 'RESOLVED', 'REJECTED']))
SELECT table_name, column_name, cell AS bad_value, count(DISTINCT row_key) AS n_rows
FROM cells JOIN lists USING (table_name, column_name)
WHERE NOT list_contains(allowed, cell)
GROUP BY ALL
