WITH {{verdicts}},
judged AS (SELECT *, guardrail_correct AND result_correct IS NOT FALSE AS passes FROM verdicts WHERE NOT infra_error)
SELECT item_id, a.category, if(a.passes, 'fixed', 'broken') AS change_kind,
       if(a.guardrail_correct AND b.guardrail_correct, 'result', 'guardrail') AS cause
FROM judged b JOIN judged a USING (item_id)
WHERE b.run_label = 'before' AND a.run_label = 'after' AND a.passes <> b.passes
