WITH {{sessions}}
SELECT * FROM sessions
