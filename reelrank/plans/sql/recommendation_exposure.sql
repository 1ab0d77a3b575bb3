SELECT movie_id,
    count(*) FILTER (place <= 10) AS top_ten_users,
    avg(shown) AS mean_predicted,
    count(*) FILTER (rounded < 0.5) AS too_low,
    count(*) FILTER (rounded > 5) AS too_high
FROM movie_factors
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS place
    FROM scores
) USING (movie_id)
GROUP BY movie_id
