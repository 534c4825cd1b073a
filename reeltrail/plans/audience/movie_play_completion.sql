WITH visits AS (SELECT * FROM (${visits}) WHERE movie_id IS NOT NULL),
plays AS (
    SELECT DISTINCT user_id, movie_id, event_time AS started
    FROM visits WHERE event_type = 'play_start'
),
finished AS (
    SELECT plays.*, (epoch_us(min(event_time)) - epoch_us(started)) / 1000000 AS seconds
    FROM (SELECT * FROM visits WHERE event_type = 'play_complete') ends
    ASOF JOIN plays ON ends.user_id = plays.user_id AND ends.movie_id = plays.movie_id
        AND event_time > started
    WHERE event_time <= started + INTERVAL 4 HOUR
    GROUP BY plays.user_id, plays.movie_id, started
)
SELECT movie_id, count(*) AS plays, count(seconds) AS completed,
    count(seconds) / count(*) AS completion_rate, median(seconds) AS median_seconds
FROM plays LEFT JOIN finished USING (user_id, movie_id, started)
GROUP BY movie_id
