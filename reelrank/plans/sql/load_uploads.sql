SELECT user_id || '-' || movie_id AS id, user_id, movie_id, rating, rated_at
FROM uploaded_ratings
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
