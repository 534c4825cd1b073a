SELECT kind, timestamp AS raw_text, ${event_time} AS event_time,
    CAST(hour(event_time) AS INT) AS utc_hour,
    strftime(event_time + INTERVAL 9 HOUR, '%Y-%m-%dT%H:%M:%S.%f+09:00') AS local_text
FROM (
    SELECT 'activity' AS kind, timestamp FROM activity_log
    UNION ALL
    SELECT 'interaction', timestamp FROM interaction_log
)
