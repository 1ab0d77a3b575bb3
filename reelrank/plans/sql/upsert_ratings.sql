SELECT user_id || '-' || movie_id AS id, user_id, movie_id, merged.rating, merged.rated_at,
    CASE
        WHEN loaded.rating IS NULL THEN 'inserted'
        WHEN loaded.rating != merged.rating THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM current_both merged LEFT JOIN current_export loaded USING (user_id, movie_id)
