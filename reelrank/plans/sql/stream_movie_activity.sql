SELECT movie_id, to_timestamp(floor(rated_at / 3600) * 3600) AS hour_start,
    count(*) AS votes, avg(rating) AS mean_rating
FROM (
    SELECT DISTINCT user_id, movie_id, rating, rated_at
    FROM valid_feed
    WHERE floor(epoch(received_at)) - rated_at BETWEEN 0 AND 86400
)
GROUP BY movie_id, hour_start
