['user_id', 'movie_id', 'timestamp', 'event_type', 'movie_category', 'page',
 'rating', 'review', 'liked']
