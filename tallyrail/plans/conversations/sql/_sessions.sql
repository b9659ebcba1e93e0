{{turns}},
sessions AS (
    SELECT first_request_id, arg_max(request_id, turn_no) AS last_request_id, session AS conversation_id,
           count(*) AS n_turns, list(question ORDER BY turn_no) AS questions
    FROM turns
    WHERE resets_before = (SELECT count(*) FROM requests r WHERE r.request_type = 'reset' AND r.session = turns.session)
    GROUP BY first_request_id, session)
