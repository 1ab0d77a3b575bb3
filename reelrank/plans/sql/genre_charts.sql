WITH members AS (
    SELECT DISTINCT id, title,
        translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') genre
    FROM (SELECT id, title, unnest(string_split(genres, '|')) AS name FROM stored_movies)
)
SELECT genre,
    row_number() OVER (
        PARTITION BY genre ORDER BY mean DESC, num_of_ratings DESC, movie_id)::INTEGER AS place,
    movie_id, title, num_of_ratings, avg_rating
FROM members JOIN export_averages ON id = movie_id::VARCHAR
WHERE genre NOT IN ('', '(none)') AND num_of_ratings >= 20
QUALIFY place <= 10
