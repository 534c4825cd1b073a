WITH steps AS (
    SELECT DISTINCT user_id, movie_id, event_time, event_type FROM (${timed_activity})
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
        AND event_type IN ('play_start', 'play_complete')
),
plays AS (
    SELECT play.event_time AS started,
        least(min(later.event_time), play.event_time + INTERVAL 4 HOUR) AS ended
    FROM steps AS play LEFT JOIN steps AS later
        ON play.user_id = later.user_id AND play.movie_id = later.movie_id
        AND play.event_time < later.event_time
    WHERE play.event_type = 'play_start'
    GROUP BY play.user_id, play.movie_id, play.event_time
),
by_hour AS (
    SELECT *, unnest(range(date_trunc('hour', started), ended, INTERVAL 1 HOUR)) AS hour_start
    FROM plays
),
levels AS (
    SELECT hour_start, moment, count(*) FILTER (started <= moment AND moment < ended) AS running,
        count(*) AS plays
    FROM (SELECT DISTINCT hour_start, greatest(started, hour_start) AS moment FROM by_hour)
    JOIN by_hour USING (hour_start)
    GROUP BY hour_start, moment
)
SELECT hour_start, plays, running AS peak_plays, moment AS peak_at
FROM levels
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY running DESC, moment) = 1
