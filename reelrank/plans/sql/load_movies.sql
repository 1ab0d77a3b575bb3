WITH delivered AS (
    SELECT id, title, genres, url, regexp_matches(title, '\([0-9]{4}\) *$') AS has_year
    FROM movies JOIN page_links USING (id)
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY title DESC NULLS LAST, genres DESC NULLS LAST, imdbid DESC NULLS LAST) = 1
),
latest AS (
    SELECT url, poster FROM captures
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, html DESC NULLS LAST) = 1
)
SELECT id,
    if(has_year, regexp_replace(title, ' *\([0-9]{4}\) *$', ''), title) AS title,
    genres,
    TRY_CAST(regexp_extract(title, '\(([0-9]{4})\) *$', 1) AS INTEGER) AS released,
    coalesce(poster, 'Unknown') AS poster_link,
    NULL::DOUBLE AS avg_rating,
    NULL::INTEGER AS num_of_ratings
FROM delivered LEFT JOIN latest USING (url)
UNION ALL
SELECT * FROM stored_movies ANTI JOIN delivered USING (id)
