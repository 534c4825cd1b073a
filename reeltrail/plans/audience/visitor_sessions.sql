WITH timeline AS (${visits})
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS events, count(*) FILTER (event_type = 'play_start') AS plays,
    count(DISTINCT movie_id) AS movies,
    first(utm_campaign ORDER BY event_time, utm_campaign) FILTER (utm_campaign IS NOT NULL)
        AS entry_campaign
FROM (${sessions})
GROUP BY user_id, session
