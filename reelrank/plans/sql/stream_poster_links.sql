SELECT id, coalesce(poster, 'Unknown') AS poster_link,
    if(poster IS NULL, NULL, captures.fetched_at) AS fetched_at
FROM page_links JOIN captures USING (url)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY poster IS NULL, captures.fetched_at DESC, poster DESC) = 1
