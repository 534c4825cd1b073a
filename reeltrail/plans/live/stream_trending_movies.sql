WITH windowed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(unnest([0, 6, 12, 18]))
            AS window_start,
        movie_id
    FROM (${timed_activity})
    WHERE event_type = 'play_start' AND movie_id IS NOT NULL
)
SELECT window_start,
    CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, movie_id) AS INT)
        AS rank,
    movie_id, count(*) AS plays
FROM windowed
GROUP BY window_start, movie_id
QUALIFY rank <= 10
