WITH raw AS (
    SELECT 'ratings' AS source, user_id, movie_id, rating, rated_at FROM ratings
    UNION ALL
    SELECT 'rating_feed', user_id, movie_id, rating, rated_at FROM rating_feed
),
judged AS (
    SELECT source,
        CASE
            WHEN user_id IS NULL THEN 'missing_user'
            WHEN movie_id IS NULL THEN 'missing_movie'
            WHEN rating IS NULL THEN 'missing_rating'
            WHEN rated_at IS NULL THEN 'missing_time'
            WHEN isnan(rating) OR rating NOT BETWEEN 0.5 AND 5 THEN 'bad_rating'
            WHEN row_number() OVER (PARTITION BY source, user_id, movie_id, rating, rated_at) > 1
                THEN 'repeat'
            WHEN rank() OVER (
                PARTITION BY source, user_id, movie_id, isnan(rating), rating BETWEEN 0.5 AND 5
                ORDER BY rated_at DESC NULLS LAST, rating DESC) > 1 THEN 'superseded'
            ELSE 'kept'
        END AS outcome
    FROM raw
)
SELECT source, outcome, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM judged
GROUP BY source, outcome
