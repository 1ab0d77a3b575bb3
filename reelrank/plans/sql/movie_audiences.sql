SELECT movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id)::INTEGER AS place,
    user_id, score
FROM scores ANTI JOIN valid_export USING (user_id, movie_id)
QUALIFY place <= 10
