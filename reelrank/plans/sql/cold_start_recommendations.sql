WITH candidates AS (
    SELECT movie_id, title, count(DISTINCT user_id) AS raters
    FROM valid_both JOIN stored_movies ON id = movie_id::VARCHAR
    GROUP BY movie_id, title
),
cold_users AS (SELECT DISTINCT user_id FROM valid_both ANTI JOIN user_factors USING (user_id))
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY raters DESC, movie_id)::INTEGER AS place,
    movie_id, title, raters
FROM (FROM cold_users, candidates) ANTI JOIN valid_both USING (user_id, movie_id)
QUALIFY place <= 10
