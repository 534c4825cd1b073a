SELECT user_id, movie_id,
    CAST(sum(CASE WHEN event_type = 'rating_submit' THEN rating ELSE 0 END) AS BIGINT)
        AS rating_sum,
    CAST(sum(CASE WHEN event_type = 'review_submit' THEN review ELSE 0 END) AS BIGINT)
        AS review_sum,
    count(*) FILTER (event_type = 'movie_click') AS click_sum,
    CAST(sum(CASE WHEN event_type = 'like_click' THEN ${points} ELSE 0 END) AS BIGINT) AS like_sum
FROM interaction_log
GROUP BY user_id, movie_id
