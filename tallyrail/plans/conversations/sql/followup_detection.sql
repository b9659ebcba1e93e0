WITH {{followups}}
SELECT request_id, is_followup, narrow_column, narrow_value FROM followups
