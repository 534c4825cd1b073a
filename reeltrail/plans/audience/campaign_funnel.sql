WITH visits AS (${visits}),
entries AS (
    SELECT user_id, utm_campaign, min(event_time) AS entered
    FROM visits WHERE event_type = 'ad_click' AND utm_campaign IS NOT NULL
    GROUP BY ALL
),
journeys AS (
    SELECT entries.*, min(event_time) FILTER (event_type = 'play_start') AS first_start,
        max(event_time) FILTER (event_type = 'play_complete') AS last_completion
    FROM entries LEFT JOIN visits ON visits.user_id = entries.user_id
        AND event_time BETWEEN entered AND entered + INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT utm_campaign, count(*) AS clicked, count(first_start) AS started,
    count(*) FILTER (last_completion >= first_start) AS completed,
    completed / clicked AS completion_rate
FROM journeys
GROUP BY utm_campaign
