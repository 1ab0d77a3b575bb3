WITH found AS (
    SELECT id, poster FROM page_links JOIN captures USING (url)
    WHERE poster IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, poster DESC) = 1
)
SELECT m.* REPLACE (coalesce(poster, poster_link) AS poster_link), poster IS NOT NULL AS filled
FROM stored_movies m
LEFT JOIN found ON m.id = found.id AND coalesce(poster_link, 'Unknown') = 'Unknown'
