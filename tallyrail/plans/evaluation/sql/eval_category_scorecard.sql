WITH {{verdicts}}
SELECT run_label, category, count(*) AS n_items, count(*) FILTER (guardrail_correct) AS n_guardrail_correct,
       count(result_correct) AS n_result_scored, count(*) FILTER (result_correct) AS n_result_correct
FROM verdicts
GROUP BY run_label, category
