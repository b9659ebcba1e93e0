WITH {{verdicts}}
SELECT run_label, item_id, infra_error, agent_rejected, guardrail_correct, executed_ok, result_correct,
       (recall_thousandths * 0.001)::DECIMAL(4, 3) AS retrieval_recall
FROM verdicts
