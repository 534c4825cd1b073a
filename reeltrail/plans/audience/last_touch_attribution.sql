WITH visits AS (${visits}),
clicks AS (
    SELECT * FROM visits WHERE event_type = 'ad_click'
    QUALIFY row_number() OVER (
        PARTITION BY user_id, event_time
        ORDER BY utm_campaign NULLS FIRST, utm_source NULLS FIRST, utm_medium NULLS FIRST) = 1
),
credited AS (
    SELECT plays.user_id, clicks.utm_campaign, clicks.utm_source, clicks.utm_medium,
        coalesce(clicks.event_time >= plays.event_time - INTERVAL 168 HOUR, false) AS attributed
    FROM (SELECT * FROM visits WHERE event_type = 'play_start') plays
    ASOF LEFT JOIN clicks
        ON plays.user_id = clicks.user_id AND plays.event_time >= clicks.event_time
)
SELECT attributed, CASE WHEN attributed THEN utm_campaign END AS utm_campaign,
    CASE WHEN attributed THEN utm_source END AS utm_source,
    CASE WHEN attributed THEN utm_medium END AS utm_medium,
    count(*) AS plays, count(DISTINCT user_id) AS visitors
FROM credited
GROUP BY ALL
