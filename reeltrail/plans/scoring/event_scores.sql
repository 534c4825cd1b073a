SELECT user_id, movie_id, event_type,
    CASE WHEN event_type = 'movie_click' THEN 1 ELSE 0 END AS click_score,
    CASE WHEN event_type = 'like_click' THEN ${points} ELSE 0 END AS like_score,
    CASE WHEN event_type = 'rating_submit' THEN rating ELSE 0 END AS rating_score,
    CASE WHEN event_type = 'review_submit' THEN review ELSE 0 END AS review_score
FROM interaction_log
