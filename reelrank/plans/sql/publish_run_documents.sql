SELECT 'movies' AS container, id, title, genres, released, poster_link,
    fresh.avg_rating, fresh.num_of_ratings::INTEGER AS num_of_ratings
FROM stored_movies JOIN export_averages fresh ON id = movie_id::VARCHAR
UNION ALL BY NAME
SELECT 'predicted-ratings' AS container, user_id::VARCHAR AS id,
    list(movie_id ORDER BY score DESC, movie_id) AS movie_ids,
    list(shown ORDER BY score DESC, movie_id) AS predicted_ratings
FROM scores WHERE user_id::VARCHAR IN (SELECT user_ref FROM refresh_requests)
GROUP BY user_id
