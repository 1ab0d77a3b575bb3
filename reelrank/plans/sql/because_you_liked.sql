WITH likes AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS fans
    FROM current_export WHERE rating >= 4
),
similarities AS (
    SELECT a.movie_id AS liked_id, b.movie_id, count(*) / sqrt(a.fans * b.fans) AS similarity
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id != b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.fans, b.fans
),
candidates AS (
    SELECT user_id, s.movie_id, sum(similarity) AS score,
        arg_min(liked_id, (-round(similarity, 9), liked_id)) AS because_id
    FROM likes JOIN similarities s ON likes.movie_id = liked_id
    GROUP BY user_id, s.movie_id
)
SELECT user_id,
    row_number() OVER (
        PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INTEGER AS place,
    movie_id, score, because_id
FROM candidates ANTI JOIN current_export USING (user_id, movie_id)
QUALIFY place <= 10
