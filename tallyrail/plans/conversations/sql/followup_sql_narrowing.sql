WITH {{followups}},
{{cleaned_replies}},
last_replies AS (
    SELECT request_id AS previous_request_id, arg_max(cleaned_sql, attempt_no) AS last_sql
    FROM cleaned_replies GROUP BY 1),
bases AS (
    SELECT narrowing.*, coalesce(last_sql, '') AS base,
           regexp_extract(base, '(?is)(?:^|[^\pL\pN_])((?:GROUP BY|ORDER BY|LIMIT)(?:[^\pL\pN_].*|$))', 1) AS tail,
           if(tail = '', base || ' ', left(base, length(base) - length(tail))) AS head
    FROM narrowing LEFT JOIN last_replies USING (previous_request_id))
SELECT request_id, previous_request_id,
       head || if(regexp_matches(head, '(?i)(^|[^\pL\pN_])WHERE[^\pL\pN_]'), 'AND ', 'WHERE ')
            || narrow_column || ' = ''' || narrow_value || ''' ' || tail AS narrowed_sql
FROM bases
