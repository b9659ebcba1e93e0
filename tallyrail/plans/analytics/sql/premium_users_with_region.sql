SELECT user_id, full_name, state_name, region FROM users JOIN states USING (state_code) WHERE user_segment = 'Premium'
