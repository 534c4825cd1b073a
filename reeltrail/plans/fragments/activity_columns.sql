['user_id', 'movie_id', 'timestamp', 'event_type', 'page', 'movie_category',
 'utm_source', 'utm_medium', 'utm_campaign', 'utm_content']
