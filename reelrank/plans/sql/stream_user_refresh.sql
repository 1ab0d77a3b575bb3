SELECT id,
    list(movie_id ORDER BY score DESC, movie_id) AS movie_ids,
    list(shown ORDER BY score DESC, movie_id) AS predicted_ratings,
    requests, last_requested_at
FROM (
    SELECT user_ref AS id, count(DISTINCT request_id) AS requests,
        max(requested_at) AS last_requested_at
    FROM refresh_requests GROUP BY user_ref
)
JOIN scores ON id = user_id::VARCHAR
GROUP BY id, requests, last_requested_at
