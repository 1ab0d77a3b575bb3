SELECT user_id, movie_id,
    CASE
        WHEN score IS NOT NULL THEN 'scored'
        WHEN movie_id IN (SELECT movie_id FROM movie_factors) THEN 'cold_user'
        WHEN user_id IN (SELECT user_id FROM user_factors) THEN 'cold_movie'
        ELSE 'cold_both'
    END AS status,
    score, shown AS predicted_rating
FROM (SELECT DISTINCT user_id, movie_id FROM rating_feed) LEFT JOIN scores USING (user_id, movie_id)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
