replies AS (
    SELECT request_id, generate_subscripts(attempts, 1)::INT AS attempt_no, unnest(attempts) AS attempt
    FROM (SELECT DISTINCT * FROM chat_requests)),
cleaned_replies AS (
    SELECT request_id, attempt_no, coalesce(attempt.model_reply, '') AS raw,
           regexp_replace(raw, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g') AS trimmed,
           regexp_replace(regexp_replace(trimmed, '(?i)^```(sql)?[\s\pZ\x0b\x85]*', ''), '```$', '') AS unfenced,
           regexp_replace(unfenced, '(?i)^(sql|query)[\s\pZ\x0b\x85]*:', '') AS unlabelled,
           regexp_replace(unlabelled, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g') AS cleaned_sql
    FROM replies)
