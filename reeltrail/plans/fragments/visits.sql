SELECT * FROM (${timed_activity}) WHERE user_id IS NOT NULL
