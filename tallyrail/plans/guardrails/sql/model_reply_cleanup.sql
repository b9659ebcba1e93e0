WITH {{cleaned_replies}}
SELECT request_id, attempt_no, cleaned_sql, cleaned_sql <> raw AS was_changed FROM cleaned_replies
