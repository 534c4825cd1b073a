SELECT CAST(hour(${event_time}) AS INT) AS hour, event_type, count(event_type) AS event_count
FROM activity_log
GROUP BY ALL
ORDER BY hour NULLS FIRST
