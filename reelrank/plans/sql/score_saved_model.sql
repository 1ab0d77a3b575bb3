SELECT user_id::VARCHAR AS id,
    list(movie_id ORDER BY score DESC, movie_id) AS movie_ids,
    list(shown ORDER BY score DESC, movie_id) AS predicted_ratings
FROM scores
GROUP BY user_id
