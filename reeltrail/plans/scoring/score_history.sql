WITH dates AS (SELECT DISTINCT user_id, movie_id, left(run_label, 10) AS valid_from FROM interaction_log),
scores AS (
    SELECT dates.user_id, dates.movie_id, valid_from, ${total_score} AS total_score
    FROM dates JOIN interaction_log AS log
        ON dates.user_id IS NOT DISTINCT FROM log.user_id
        AND dates.movie_id IS NOT DISTINCT FROM log.movie_id
        AND left(run_label, 10) <= valid_from
    GROUP BY dates.user_id, dates.movie_id, valid_from
),
versions AS (
    SELECT * FROM scores
    WINDOW by_date AS (PARTITION BY user_id, movie_id ORDER BY valid_from)
    QUALIFY row_number() OVER by_date = 1 OR total_score IS DISTINCT FROM lag(total_score) OVER by_date
)
SELECT user_id, movie_id, valid_from,
    lead(valid_from) OVER (PARTITION BY user_id, movie_id ORDER BY valid_from) AS valid_to,
    total_score
FROM versions
