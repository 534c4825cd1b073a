CASE WHEN event_type = 'movie_click' THEN 1
    WHEN event_type = 'like_click' AND liked = 1 THEN 3
    WHEN event_type = 'like_click' AND liked = 0 THEN -3
    WHEN event_type = 'rating_submit' THEN coalesce(rating, 0)
    WHEN event_type = 'review_submit' THEN coalesce(review, 0)
    ELSE 0
END
