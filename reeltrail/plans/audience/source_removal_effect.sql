WITH RECURSIVE visits AS (${visits}),
wins AS (
    SELECT user_id, min(event_time) AS won_at
    FROM visits WHERE event_type = 'play_complete' GROUP BY user_id
),
touches AS (
    SELECT utm_source, '>' || utm_source AS origin, row_number() OVER path AS place,
        coalesce('>' || lead(utm_source) OVER path, if(won_at IS NULL, 'lost', 'won')) AS target
    FROM visits LEFT JOIN wins USING (user_id)
    WHERE event_type = 'ad_click' AND utm_source IS NOT NULL
        AND (won_at IS NULL OR event_time < won_at)
    WINDOW path AS (PARTITION BY user_id ORDER BY event_time, utm_source)
),
chain AS MATERIALIZED (
    SELECT origin, target, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS chance
    FROM (SELECT origin, target FROM touches
        UNION ALL SELECT 'start', origin FROM touches WHERE place = 1)
    GROUP BY origin, target
),
walk AS (
    SELECT DISTINCT origin AS removed, 0 AS moves, 'start' AS state, CAST(1 AS DOUBLE) AS mass
    FROM chain
    UNION ALL
    SELECT removed, moves + 1, target, sum(mass * chance)
    FROM walk JOIN chain ON origin = state
    WHERE moves < 30 AND target <> removed
    GROUP BY removed, moves, target
),
chances AS (
    SELECT removed, coalesce(sum(mass) FILTER (state = 'won'), 0) AS chance FROM walk GROUP BY ALL
)
SELECT utm_source, count(*) AS touches,
    (SELECT chance FROM chances WHERE removed = 'start') AS base_chance,
    chance AS chance_without,
    round(1 - chance / nullif((SELECT chance FROM chances WHERE removed = 'start'), 0), 6)
        AS removal_effect
FROM touches JOIN chances ON removed = origin
GROUP BY utm_source, chance
