SELECT url,
    CASE
        WHEN count(fetched_at) = 0 THEN 'never_fetched'
        WHEN count(nullif(html, '')) = 0 THEN 'no_html'
        ELSE 'no_poster'
    END AS reason,
    count(DISTINCT id) AS movie_count,
    count(DISTINCT fetched_at) AS attempts,
    max(fetched_at) AS last_fetched_at
FROM page_links SEMI JOIN movies USING (id) LEFT JOIN captures USING (url)
WHERE url IS NOT NULL
GROUP BY url
HAVING count(poster) = 0
