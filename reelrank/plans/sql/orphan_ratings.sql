SELECT movie_id, num_of_ratings, avg_rating, last_rated_at,
    movie_id::VARCHAR IN (SELECT id FROM movies JOIN links USING (id)) AS deliverable
FROM both_averages
WHERE movie_id::VARCHAR NOT IN (SELECT id FROM stored_movies)
