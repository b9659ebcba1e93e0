WITH calls AS (
    SELECT request_ts::DATE AS usage_day, unnest(token_usage) AS entry FROM (SELECT DISTINCT * FROM chat_requests))
SELECT usage_day, entry.provider AS provider, entry.model AS model, entry.call_name AS call_name, count(*) AS n_calls,
       coalesce(sum(entry.input_tokens), 0)::BIGINT AS input_tokens,
       coalesce(sum(entry.output_tokens), 0)::BIGINT AS output_tokens,
       if(entry.provider = 'borel' AND entry.model = 'borel-4',
          input_tokens * 0.0000025 + output_tokens * 0.0000100,
          input_tokens * 0.0000030 + output_tokens * 0.0000150)::DECIMAL(24, 7) AS cost_usd
FROM calls
WHERE entry IS NOT NULL
GROUP BY 1, 2, 3, 4
