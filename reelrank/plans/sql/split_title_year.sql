WITH both_rules AS (
    SELECT id, raw_title,
        regexp_replace(raw_title, ' *\([0-9]{4}\) *$', '') AS title,
        TRY_CAST(regexp_extract(raw_title, '\(([0-9]{4})\) *$', 1) AS INTEGER) AS released,
        left(raw_title, greatest(length(raw_title) - 7, 0)) AS cut_title,
        TRY_CAST(regexp_extract(raw_title, '(?s)([0-9]{4}).$', 1) AS INTEGER) AS cut_year
    FROM (SELECT DISTINCT id, title AS raw_title FROM movies)
)
SELECT *, title IS NOT DISTINCT FROM cut_title AND released IS NOT DISTINCT FROM cut_year AS agree
FROM both_rules
