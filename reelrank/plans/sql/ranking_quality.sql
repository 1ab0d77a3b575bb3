WITH lists AS (
    SELECT user_id, movie_id,
        row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS place
    FROM scores ANTI JOIN valid_export USING (user_id, movie_id)
    QUALIFY place <= 10
),
judged AS (
    SELECT user_id, count(*) AS liked, count(place)::INTEGER AS hits,
        coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM current_feed
    SEMI JOIN user_factors USING (user_id)
    ANTI JOIN valid_export USING (user_id, movie_id)
    LEFT JOIN lists USING (user_id, movie_id)
    WHERE rating >= 4
    GROUP BY user_id
)
SELECT user_id, liked, hits, hits / 10 AS precision_at_10, hits / liked AS recall_at_10,
    gain / list_sum([1 / log2(p + 1) FOR p IN generate_series(1, least(liked, 10))]) AS ndcg_at_10
FROM judged
