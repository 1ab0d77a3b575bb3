SELECT
    CASE
        WHEN is_train THEN 'train'
        WHEN user_trained AND movie_trained THEN 'test'
        WHEN movie_trained THEN 'cold_user'
        WHEN user_trained THEN 'cold_movie'
        ELSE 'cold_both'
    END AS segment,
    count(*) AS pairs,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT movie_id) AS movie_count,
    avg(rating) AS mean_rating
FROM (
    SELECT *,
        bool_or(is_train) OVER (PARTITION BY user_id) AS user_trained,
        bool_or(is_train) OVER (PARTITION BY movie_id) AS movie_trained
    FROM split
)
GROUP BY segment
