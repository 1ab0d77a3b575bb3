SELECT file_name,
    count(line_no) - count(reason) AS accepted,
    count(reason) AS rejected,
    coalesce(sum(TRY_CAST(fields[3] AS DOUBLE)) FILTER (reason IS NULL), 0) AS rating_sum
FROM (SELECT DISTINCT file_name FROM upload_lines WHERE ends_with(file_name, '/ratings.csv'))
LEFT JOIN upload_records USING (file_name)
GROUP BY file_name
