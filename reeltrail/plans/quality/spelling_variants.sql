WITH counts AS (
    SELECT column_name, value, count(*) AS events
    FROM (UNPIVOT activity_log
        ON event_type, page, movie_category, utm_campaign, utm_source, utm_medium, utm_content
        INTO NAME column_name VALUE value)
    GROUP BY column_name, value
)
SELECT *,
    first(value) OVER (
        PARTITION BY column_name, lower(trim(value, ' ')) ORDER BY events DESC, value
    ) AS usual_value
FROM counts
QUALIFY value <> usual_value
