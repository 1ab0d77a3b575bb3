WITH bands AS (
    SELECT user_id, (2 ** floor(log2(count(DISTINCT movie_id))))::BIGINT AS band
    FROM valid_export GROUP BY user_id
)
SELECT coalesce(band, 0) AS band, count(score) AS scored, count(*) - count(score) AS cold,
    sqrt(avg((score - rating) ** 2)) AS rmse,
    sqrt(avg((shown - rating) ** 2)) AS shown_rmse
FROM current_feed LEFT JOIN bands USING (user_id) LEFT JOIN scores USING (user_id, movie_id)
GROUP BY 1
