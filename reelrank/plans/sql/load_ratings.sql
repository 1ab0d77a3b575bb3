SELECT user_id || '-' || movie_id AS id, user_id, movie_id, rating FROM current_export
