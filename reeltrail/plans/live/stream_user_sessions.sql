WITH timeline AS (${timed_interactions})
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS events, CAST(sum(points) AS BIGINT) AS points
FROM (${sessions})
GROUP BY user_id, session
