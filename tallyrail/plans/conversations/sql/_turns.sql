-- Turns with equal session, solo and resets_before share a history.
requests AS (
    SELECT *, nullif(conversation_id, '') AS session, if(session IS NULL, request_id, NULL) AS solo
    FROM (SELECT DISTINCT * FROM chat_requests)),
numbered AS (
    SELECT *, count(*) FILTER (request_type = 'reset')
                  OVER (PARTITION BY session, solo ORDER BY request_ts, request_id) AS resets_before
    FROM requests),
turns AS (
    SELECT *, coalesce(attempts[-1].model_reply, '') AS reply,
           row_number() OVER so_far AS turn_no,
           first(request_id) OVER so_far AS first_request_id,
           lag(request_id) OVER so_far AS previous_request_id,
           concat_ws(' ', lag(question, 2) OVER so_far, lag(question) OVER so_far, question) AS retrieval_text
    FROM numbered
    WHERE request_type = 'ask' AND question <> '' AND crash_error IS NULL
    WINDOW so_far AS (PARTITION BY session, solo, resets_before ORDER BY request_ts, request_id))
