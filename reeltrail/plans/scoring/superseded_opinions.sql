WITH opinions AS (
    SELECT movie_id, points,
        row_number() OVER (
            PARTITION BY user_id, movie_id, event_type ORDER BY event_time DESC, points DESC
        ) = 1 AS is_latest
    FROM (${timed_interactions})
    WHERE movie_id IS NOT NULL
        AND (event_type = 'like_click' AND liked IN (0, 1)
            OR event_type = 'rating_submit' AND rating BETWEEN 0 AND 5)
)
SELECT movie_id, count(*) AS opinions, count(*) FILTER (NOT is_latest) AS superseded,
    CAST(sum(points) AS BIGINT) AS points,
    CAST(sum(opinions.points) FILTER (is_latest) AS BIGINT) AS latest_points
FROM opinions
GROUP BY movie_id
