WITH records AS (SELECT DISTINCT kind, fields FROM upload_records WHERE reason IS NULL)
SELECT m.fields[1] AS id, m.fields[2] AS title, m.fields[3] AS genres,
    l.fields[2] AS imdbid, l.fields[3] AS tmdbid
FROM records m JOIN records l ON m.fields[1] = l.fields[1]
WHERE m.kind = 'movies' AND l.kind = 'links'
