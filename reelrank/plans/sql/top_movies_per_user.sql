SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INTEGER AS place,
    movie_id, shown AS predicted_rating
FROM scores
QUALIFY place <= 10
