SELECT id, title,
    coalesce(fresh.avg_rating, m.avg_rating) AS avg_rating,
    coalesce(fresh.num_of_ratings, m.num_of_ratings)::INTEGER AS num_of_ratings
FROM stored_movies m LEFT JOIN both_averages fresh ON id = movie_id::VARCHAR
