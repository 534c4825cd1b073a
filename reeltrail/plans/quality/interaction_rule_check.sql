WITH runs AS (
    SELECT run_label, count(*) AS row_count,
        count(*) FILTER (user_id IS NULL OR movie_id IS NULL) AS missing_id,
        count(*) - count(${event_time}) AS bad_time,
        count(*) - count(*) FILTER (
            event_type IN ('movie_click', 'like_click', 'rating_submit', 'review_submit'))
            AS unknown_type,
        count(*) FILTER (event_type = 'rating_submit' AND coalesce(rating, -1) NOT BETWEEN 0 AND 5)
            AS bad_rating,
        count(*) FILTER (event_type = 'review_submit' AND coalesce(review, -1) NOT IN (0, 1))
            AS bad_review,
        count(*) FILTER (event_type = 'like_click' AND coalesce(liked, -1) NOT IN (0, 1))
            AS bad_liked,
        count(*) FILTER (rating IS NOT NULL AND event_type IS DISTINCT FROM 'rating_submit'
            OR review IS NOT NULL AND event_type IS DISTINCT FROM 'review_submit'
            OR liked IS NOT NULL AND event_type IS DISTINCT FROM 'like_click') AS stray_value,
        count(*) FILTER (event_type = 'movie_click' AND page IS DISTINCT FROM 'main'
            OR event_type IN ('like_click', 'rating_submit', 'review_submit')
                AND page IS DISTINCT FROM 'movie_detail') AS wrong_page
    FROM interaction_log
    GROUP BY run_label
)
SELECT run_label, rule, violations, row_count
FROM (UNPIVOT runs ON COLUMNS(* EXCLUDE (run_label, row_count)) INTO NAME rule VALUE violations)
