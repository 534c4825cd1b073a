WITH visits AS (SELECT * FROM (${visits}) WHERE movie_id IS NOT NULL)
SELECT clicks.user_id, clicks.movie_id, clicks.utm_campaign, clicks.event_time AS click_time,
    min(plays.event_time) AS play_time
FROM (SELECT * FROM visits WHERE event_type = 'ad_click') clicks
LEFT JOIN (SELECT * FROM visits WHERE event_type = 'play_start') plays
    ON plays.user_id = clicks.user_id AND plays.movie_id = clicks.movie_id
    AND plays.event_time BETWEEN clicks.event_time AND clicks.event_time + INTERVAL 30 MINUTE
GROUP BY ALL
