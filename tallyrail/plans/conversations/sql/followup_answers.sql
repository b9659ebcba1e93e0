WITH {{followups}},
{{feeds}},
runs AS (SELECT *, turn_no - row_number() OVER (PARTITION BY first_request_id ORDER BY turn_no) AS run FROM narrowing),
asked AS (
    SELECT request_id, list_sort(list_distinct(
        list(narrow_column || '=' || narrow_value) OVER (PARTITION BY first_request_id, run ORDER BY turn_no)
    )) AS conditions
    FROM runs),
traits AS (
    SELECT ['transaction_type=' || transaction_type, 'state_code=' || p.state_code, 'category_group=' || category_group]
               || array(SELECT 'status=' || d.status FROM d WHERE d.transaction_id = p.transaction_id) AS met,
           count(*) AS n, sum(amount) FILTER (p.status = 'SUCCESS') AS settled
    FROM p LEFT JOIN merchants USING (merchant_id) LEFT JOIN merchant_categories USING (category_id)
    GROUP BY 1)
SELECT request_id, conditions, coalesce(sum(n), 0)::BIGINT AS volume, sum(settled)::DECIMAL(22, 2) AS gmv
FROM asked LEFT JOIN traits ON list_has_all(met, conditions)
GROUP BY request_id, conditions
