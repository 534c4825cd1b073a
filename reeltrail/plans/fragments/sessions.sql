-- The rows of "timeline", each with the number of its session.
SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_time) AS session
FROM (
    SELECT *, CAST(coalesce(
        event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
            > INTERVAL 30 MINUTE,
        true) AS INT) AS opens
    FROM timeline
)
