WITH vectors AS (
    SELECT movie_id, features::DOUBLE[] AS v FROM movie_factors WHERE list_dot_product(v, v) > 0
),
pairs AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, title AS neighbour_title,
        list_cosine_similarity(a.v, b.v) AS similarity
    FROM vectors a
    JOIN vectors b ON a.movie_id != b.movie_id
    JOIN stored_movies ON id = b.movie_id::VARCHAR
)
SELECT movie_id,
    row_number() OVER (
        PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INTEGER AS place,
    neighbour_id, neighbour_title, similarity
FROM pairs
QUALIFY place <= 10
