WITH loaded AS (SELECT DISTINCT id FROM movies JOIN links USING (id))
SELECT 'movies' AS stage,
    (SELECT count(*) FROM movies) AS rows_read,
    (SELECT count(*) FROM loaded) AS rows_written
UNION ALL
SELECT 'ratings', (SELECT count(*) FROM ratings), (SELECT count(*) FROM current_export)
UNION ALL
SELECT 'averages',
    (SELECT count(*) FROM current_export),
    (SELECT count(*) FROM loaded JOIN export_averages ON id = movie_id::VARCHAR)
