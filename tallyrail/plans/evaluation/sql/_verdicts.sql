{{row_differences}},
verdicts AS (
    SELECT *, crash_error IS NOT NULL AS infra_error, agent_failed OR infra_error AS agent_rejected,
           CASE WHEN NOT infra_error THEN agent_rejected = expected_reject END AS guardrail_correct,
           CASE WHEN NOT expected_reject THEN NOT agent_rejected END AS executed_ok,
           CASE WHEN executed_ok AND gold_rows IS NOT NULL THEN is_match END AS result_correct,
           (2000 * len([t FOR t IN expected_titles IF list_contains(retrieved_titles, t)])
               + list_count(expected_titles))
               // nullif(2 * list_count(expected_titles), 0) AS recall_thousandths
    FROM compared)
