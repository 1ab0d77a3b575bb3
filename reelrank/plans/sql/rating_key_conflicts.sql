SELECT user_id || '-' || movie_id AS id,
    count(DISTINCT rating) AS distinct_ratings,
    count(*) AS submissions,
    first(rating ORDER BY rated_at, rating) AS first_rating,
    min(rated_at) AS first_at,
    last(rating ORDER BY rated_at, rating) AS kept_rating,
    max(rated_at) AS kept_at
FROM (SELECT DISTINCT * FROM valid_export)
GROUP BY user_id, movie_id
HAVING distinct_ratings > 1
