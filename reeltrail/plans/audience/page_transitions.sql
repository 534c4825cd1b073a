WITH steps AS (
    SELECT page AS from_page,
        CASE WHEN lead(event_time) OVER visit <= event_time + INTERVAL 30 MINUTE
            THEN lead(page) OVER visit END AS to_page
    FROM (${visits})
    WHERE page IS NOT NULL
    WINDOW visit AS (PARTITION BY user_id ORDER BY event_time, page)
)
SELECT from_page, to_page, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM steps
GROUP BY from_page, to_page
