WITH copies AS (
    SELECT run_label, min(run_label) OVER event AS first_run, row_number() OVER event AS copy
    FROM activity_log
    WINDOW event AS (
        PARTITION BY user_id, movie_id, timestamp, event_type, page, movie_category,
            utm_source, utm_medium, utm_campaign, utm_content
        ORDER BY run_label)
)
SELECT run_label, count(*) AS landed_rows, count(*) FILTER (copy = 1) AS new_events,
    count(*) FILTER (first_run < run_label) AS relanded_rows,
    count(*) FILTER (first_run = run_label AND copy > 1) AS repeated_rows
FROM copies
GROUP BY run_label
