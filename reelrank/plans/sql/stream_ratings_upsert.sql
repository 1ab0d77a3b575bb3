SELECT user_id || '-' || movie_id AS id, * FROM current_feed
