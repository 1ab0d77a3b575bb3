SELECT entry.id AS user_ref, entry.movie_id, title, released, poster_link, fresh.avg_rating,
    shown AS predicted_rating, own.rating AS own_rating
FROM list_entries entry
JOIN stored_movies m ON m.id = entry.movie_id::VARCHAR
LEFT JOIN export_averages fresh ON fresh.movie_id = entry.movie_id
LEFT JOIN current_export own ON own.user_id::VARCHAR = entry.id AND own.movie_id = entry.movie_id
WHERE score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entry.id, entry.movie_id ORDER BY place) = 1
