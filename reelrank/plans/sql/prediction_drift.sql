WITH changes AS (
    SELECT id, abs(entry.shown - scores.shown) AS change
    FROM list_entries entry
    JOIN scores ON id = user_id::VARCHAR AND entry.movie_id = scores.movie_id
)
SELECT id, count(change)::INTEGER AS compared, (count(*) FILTER (change > 0))::INTEGER AS changed,
    avg(change) AS mean_change, max(change) AS max_change
FROM stored_predictions SEMI JOIN user_factors ON id = user_id::VARCHAR LEFT JOIN changes USING (id)
GROUP BY id
