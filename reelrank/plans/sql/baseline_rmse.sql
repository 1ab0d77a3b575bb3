WITH evaluated AS (
    SELECT rating,
        avg(rating) FILTER (is_train) OVER () AS overall_mean,
        avg(rating) FILTER (is_train) OVER (PARTITION BY movie_id) AS movie_mean,
        avg(rating) FILTER (is_train) OVER (PARTITION BY user_id) AS user_mean
    FROM split
    QUALIFY NOT is_train AND movie_mean IS NOT NULL AND user_mean IS NOT NULL
)
SELECT predictor, count(rating) AS pairs,
    sqrt(avg((prediction - rating) ** 2)) AS rmse,
    avg(abs(prediction - rating)) AS mae
FROM (VALUES ('overall_mean'), ('movie_mean'), ('user_mean')) predictors (predictor)
LEFT JOIN (
    FROM evaluated UNPIVOT (prediction FOR predictor IN (overall_mean, movie_mean, user_mean))
) USING (predictor)
GROUP BY predictor
