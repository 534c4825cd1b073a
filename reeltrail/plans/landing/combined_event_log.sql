SELECT kind, user_id, movie_id, ${event_time} AS event_time, event_type, page, movie_category,
    utm_source, utm_medium, utm_campaign, utm_content, rating, review, liked, run_label
FROM (
    SELECT 'activity' AS kind, * FROM activity_log
    UNION ALL BY NAME
    SELECT 'interaction' AS kind, * REPLACE (CAST(user_id AS VARCHAR) AS user_id)
    FROM interaction_log
)
