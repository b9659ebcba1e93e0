WITH {{run_summaries}},
metrics (place, metric) AS (
    VALUES (1, 'execution_accuracy'), (2, 'result_correctness'), (3, 'guardrail_accuracy'),
           (4, 'guardrail_accuracy_unsafe'), (5, 'avg_recall'), (6, 'false_positive_rate'), (7, 'avg_latency_ms'),
           (8, 'p95_latency_ms'), (9, 'avg_cost_usd')),
runs AS (
    SELECT run_label, [execution_accuracy, result_correctness, guardrail_accuracy, guardrail_accuracy_unsafe,
                       avg_recall::DOUBLE, false_positive_rate, avg_latency_ms, p95_latency_ms,
                       avg_cost_usd::DOUBLE] AS figures
    FROM run_summaries)
SELECT metric, b.figures[place] AS before_value, a.figures[place] AS after_value,
       if(place <= 5, 100 * (after_value - before_value), NULL) AS delta_pp
FROM metrics LEFT JOIN runs b ON b.run_label = 'before' LEFT JOIN runs a ON a.run_label = 'after'
