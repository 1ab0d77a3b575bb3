WITH described AS (SELECT id, count(*) AS n FROM (SELECT DISTINCT * FROM movies) GROUP BY id),
linked AS (SELECT id, count(*) AS n FROM (SELECT DISTINCT * FROM links) GROUP BY id),
sharing AS (
    SELECT DISTINCT own.id, true AS shares
    FROM links own JOIN links other ON own.imdbid = other.imdbid AND own.id != other.id
)
SELECT id,
    coalesce(described.n, 0) AS movie_versions,
    coalesce(linked.n, 0) AS link_versions,
    movie_versions * link_versions AS joined_rows,
    coalesce(shares, false) AS shares_page
FROM described FULL JOIN linked USING (id) LEFT JOIN sharing USING (id)
WHERE id IS NOT NULL AND (movie_versions != 1 OR link_versions != 1 OR shares_page)
