SELECT request_id, user_ref, count(DISTINCT movie_id) AS movies_rated,
    max(received_at) AS last_received_at
FROM refresh_requests
LEFT JOIN valid_feed ON user_ref = user_id::VARCHAR
    AND epoch_us(requested_at) - epoch_us(received_at) BETWEEN 0 AND 3600000000
GROUP BY request_id, user_ref
