SELECT url, fetched_at, coalesce(poster, 'Unknown') AS poster_link,
    coalesce(len(list_distinct(posters)), 0)::INTEGER AS candidates
FROM captures
