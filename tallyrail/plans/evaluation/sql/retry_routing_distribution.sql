WITH routes AS (
    SELECT run_label, retry_count,
           CASE WHEN crash_error IS NOT NULL THEN 'crash' WHEN NOT agent_failed THEN 'summarize'
                WHEN retry_count >= 2 THEN 'fail_no_retries_left' ELSE 'fail_early' END AS final_route,
           count(DISTINCT item_id) AS n_items
    FROM eval_records GROUP BY ALL)
SELECT * EXCLUDE (n), ((20000 * n_items + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS share_pct
FROM (SELECT *, (sum(n_items) OVER (PARTITION BY run_label))::BIGINT AS n FROM routes)
