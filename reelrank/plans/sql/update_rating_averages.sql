SELECT id, title, genres, released, poster_link,
    coalesce(fresh.avg_rating, m.avg_rating) AS avg_rating,
    coalesce(fresh.num_of_ratings, m.num_of_ratings)::INTEGER AS num_of_ratings
FROM stored_movies m LEFT JOIN export_averages fresh ON id = movie_id::VARCHAR
