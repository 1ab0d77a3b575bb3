WITH listed AS (
    SELECT id,
        count(DISTINCT rated.movie_id) AS covered,
        count(DISTINCT entry.movie_id) - covered AS obsolete
    FROM stored_predictions
    LEFT JOIN list_entries entry USING (id)
    LEFT JOIN export_averages rated ON entry.movie_id = rated.movie_id
    GROUP BY id
),
compared AS (
    SELECT id, user_id, covered,
        (SELECT count(*) FROM export_averages) - coalesce(covered, 0) AS missing_movies,
        coalesce(obsolete, 0) AS obsolete_movies
    FROM listed
    FULL JOIN (SELECT DISTINCT user_id, user_id::VARCHAR AS id FROM valid_export) USING (id)
)
SELECT id,
    CASE
        WHEN covered IS NULL THEN 'no_list'
        WHEN user_id IS NULL THEN 'no_ratings'
        WHEN missing_movies + obsolete_movies > 0 THEN 'outdated'
        ELSE 'complete'
    END AS status,
    missing_movies, obsolete_movies
FROM compared
