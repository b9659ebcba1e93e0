WITH {{histories}}
SELECT request_id, turn_no, history FROM histories
