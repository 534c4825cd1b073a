SELECT *, ${event_time} AS event_time, ${points} AS points
FROM interaction_log
WHERE event_time IS NOT NULL AND user_id IS NOT NULL
