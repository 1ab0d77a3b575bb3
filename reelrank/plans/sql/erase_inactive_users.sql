WITH active AS (SELECT DISTINCT user_id FROM current_both WHERE rated_at >= 1640995200),
votes AS (SELECT *, user_id IN (FROM active) AS stays FROM current_both),
losing AS (
    SELECT movie_id::VARCHAR AS id, true AS loses,
        round_even(sum(rating) FILTER (stays) * 10 / count(*) FILTER (stays), 0) / 10 AS corrected
    FROM votes GROUP BY movie_id HAVING NOT bool_and(stays)
),
entries (table_name, stays, affected, figure) AS (
    SELECT 'ratings', stays, NOT stays, rating FROM votes
    UNION ALL
    SELECT 'predictions', user_id NOT NULL, user_id IS NULL, len(movie_ids)
    FROM stored_predictions LEFT JOIN active ON id = user_id::VARCHAR
    UNION ALL
    SELECT 'user_vectors', a.user_id NOT NULL, a.user_id IS NULL, list_sum(features::DOUBLE[])
    FROM user_factors u LEFT JOIN active a ON u.user_id = a.user_id
    UNION ALL
    SELECT 'movies', true, loses, if(loses, corrected, avg_rating)
    FROM stored_movies LEFT JOIN losing USING (id)
)
SELECT table_name, count(*) FILTER (stays) AS rows_left,
    count(*) FILTER (affected) AS rows_affected,
    coalesce(sum(figure) FILTER (stays), 0) AS control_sum
FROM (SELECT unnest(['ratings', 'predictions', 'user_vectors', 'movies']) AS table_name)
LEFT JOIN entries USING (table_name)
GROUP BY table_name
