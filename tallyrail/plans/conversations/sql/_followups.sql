{{turns}},
followups AS (
    SELECT *, turn_no > 1 AND regexp_matches(lower(question), 'now |only |just |restrict') AS is_followup,
           list_filter(
               ['upi', 'card', 'neft', 'imps', 'essential', 'discretionary', 'open', 'resolved', 'rejected', 'kavela'],
               lambda word: contains(lower(question), word))[1] AS keyword,
           CASE WHEN keyword IN ('upi', 'card', 'neft', 'imps') THEN 'transaction_type'
                WHEN keyword IN ('essential', 'discretionary') THEN 'category_group'
                WHEN keyword IN ('open', 'resolved', 'rejected') THEN 'status'
                WHEN keyword = 'kavela' THEN 'state_code' END AS narrow_column,
           CASE narrow_column WHEN 'state_code' THEN 'KA' WHEN 'category_group' THEN upper(keyword[1]) || keyword[2:]
                ELSE upper(keyword) END AS narrow_value
    FROM turns),
narrowing AS (FROM followups WHERE is_followup AND keyword IS NOT NULL)
