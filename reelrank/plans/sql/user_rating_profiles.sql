SELECT user_id, count(*) AS num_of_ratings,
    round_even(sum(rating) * 10 / count(*), 0) / 10 AS avg_rating,
    min(rating) AS lowest, max(rating) AS highest,
    avg(mean) AS expected_rating, max(rated_at) AS last_rated_at
FROM current_export JOIN export_averages USING (movie_id)
GROUP BY user_id
