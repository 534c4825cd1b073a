WITH visits AS (${visits}),
entries AS (
    SELECT user_id, utm_campaign, utm_content, event_time AS entered
    FROM visits WHERE event_type = 'ad_click' AND utm_campaign IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, utm_campaign ORDER BY event_time, utm_content NULLS FIRST) = 1
),
creatives AS (
    SELECT utm_campaign, utm_content, count(*) AS visitors,
        count(*) FILTER (EXISTS (
            SELECT 1 FROM visits
            WHERE visits.user_id = entries.user_id AND event_type = 'play_start'
                AND event_time BETWEEN entered AND entered + INTERVAL 24 HOUR
        )) AS started
    FROM entries
    GROUP BY utm_campaign, utm_content
),
compared AS (
    SELECT *, nullif(sum(visitors) OVER campaign - visitors, 0) AS others,
        (sum(started) OVER campaign - started) / others AS others_rate,
        sum(started) OVER campaign / sum(visitors) OVER campaign AS pooled
    FROM creatives
    WINDOW campaign AS (PARTITION BY utm_campaign)
)
SELECT utm_campaign, utm_content, visitors, started, started / visitors AS start_rate, others_rate,
    (start_rate - others_rate)
        / nullif(sqrt(pooled * (1 - pooled) * (1 / visitors + 1 / others)), 0) AS z_score
FROM compared
