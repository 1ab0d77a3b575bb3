WITH dated AS (
    SELECT *, DATE '1970-01-01' + (rated_at // 86400)::INTEGER AS rated_on
    FROM valid_export WHERE rated_at BETWEEN 0 AND 4102444799
),
standing AS (
    SELECT days.movie_id, days.rated_on, arg_max(rating, (rated_at, rating)) AS rating
    FROM (SELECT DISTINCT movie_id, rated_on FROM dated) days
    JOIN dated ON dated.movie_id = days.movie_id AND dated.rated_on <= days.rated_on
    GROUP BY days.movie_id, days.rated_on, user_id
)
SELECT movie_id, rated_on, count(*) AS num_of_ratings,
    round_even(sum(rating) * 10 / count(*), 0) / 10 AS avg_rating
FROM standing
GROUP BY movie_id, rated_on
