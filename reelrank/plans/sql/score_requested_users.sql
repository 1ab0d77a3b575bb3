SELECT user_id, movie_id, shown AS predicted_rating,
    row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INTEGER AS place
FROM scores
WHERE user_id::VARCHAR IN (SELECT user_ref FROM refresh_requests)
