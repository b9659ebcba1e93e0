WITH {{turns}}
SELECT request_id, retrieval_text, least(turn_no, 3)::INT AS n_blended FROM turns
