WITH marked AS (
    SELECT *,
        movie_id IS NOT NULL
            AND place = min(place) FILTER (score IS NOT NULL) OVER (PARTITION BY id, movie_id) kept
    FROM list_entries
)
SELECT id,
    coalesce(list(movie_id ORDER BY place) FILTER (kept), []) AS movie_ids,
    coalesce(list(shown ORDER BY place) FILTER (kept), []) AS predicted_ratings,
    (count(place) - count(*) FILTER (kept))::INTEGER AS dropped,
    (count(*) FILTER (kept AND shown != rounded))::INTEGER AS clamped
FROM stored_predictions LEFT JOIN marked USING (id)
GROUP BY id
