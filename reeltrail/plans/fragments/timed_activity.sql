SELECT *, ${event_time} AS event_time FROM activity_log WHERE event_time IS NOT NULL
