SELECT count(*) AS rating_count,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT movie_id) AS movie_count,
    user_count * movie_count AS cells,
    rating_count / nullif(cells, 0) AS density,
    max(of_user) AS max_per_user,
    max(of_movie) AS max_per_movie
FROM (
    SELECT *,
        count(*) OVER (PARTITION BY user_id) AS of_user,
        count(*) OVER (PARTITION BY movie_id) AS of_movie
    FROM current_export
)
