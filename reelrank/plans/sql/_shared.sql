-- Parquet statistics leave out NaN, so DuckDB may skip a range check. Hence the explicit isnan.
WITH valid_export AS (
    SELECT user_id, movie_id, rating, rated_at
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
        AND rating BETWEEN 0.5 AND 5 AND NOT isnan(rating)
),
valid_feed AS (
    SELECT user_id, movie_id, rating, rated_at, received_at
    FROM rating_feed
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
        AND rating BETWEEN 0.5 AND 5 AND NOT isnan(rating)
),
valid_both AS (
    SELECT * FROM valid_export UNION ALL SELECT * EXCLUDE (received_at) FROM valid_feed
),
current_export AS (
    SELECT * FROM valid_export
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
),
current_feed AS (
    SELECT * FROM valid_feed
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC, received_at) = 1
),
current_both AS (
    SELECT * FROM valid_both
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
),
export_averages AS (
    SELECT movie_id, count(*) AS num_of_ratings, sum(rating) / count(*) AS mean,
        round_even(sum(rating) * 10 / count(*), 0) / 10 AS avg_rating
    FROM current_export GROUP BY movie_id
),
both_averages AS (
    SELECT movie_id, count(*) AS num_of_ratings, max(rated_at) AS last_rated_at,
        round_even(sum(rating) * 10 / count(*), 0) / 10 AS avg_rating
    FROM current_both GROUP BY movie_id
),
split AS (
    SELECT *,
        ('0x' || left(md5(user_id || '-' || movie_id || '|12345'), 8))::BIGINT % 1000 < 700
            AS is_train
    FROM current_export
),
scores AS NOT MATERIALIZED (
    SELECT user_id, movie_id,
        list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[]) AS score,
        round_even(score * 10, 0) / 10 AS rounded,
        least(greatest(rounded, 0.5), 5) AS shown
    FROM user_factors u, movie_factors m
),
list_entries AS (
    SELECT id, place::INTEGER AS place, movie_ids[place] AS movie_id,
        if(isnan(predicted_ratings[place]), NULL, predicted_ratings[place]::DOUBLE) AS score,
        round_even(score * 10, 0) / 10 AS rounded,
        CASE WHEN score IS NOT NULL THEN least(greatest(rounded, 0.5), 5) END AS shown
    FROM (
        SELECT *, unnest(generate_series(1, greatest(len(movie_ids), len(predicted_ratings)))) place
        FROM stored_predictions
    )
),
captures AS (
    SELECT url, html, fetched_at,
        regexp_extract_all(html, 'https://img\.media\.example/images/M[a-zA-Z0-9:/''@._,-]+')
            AS posters,
        posters[1] AS poster
    FROM title_pages
),
page_links AS (
    SELECT id, imdbid, 'https://titles.example/title/tt' || imdbid || '/' AS url FROM links
),
upload_records AS (
    SELECT file_name, line_no, raw_line,
        regexp_extract(file_name, '/(ratings|movies|links)\.csv$', 1) AS kind,
        [
            nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields,
        CASE
            WHEN raw_line = '' THEN 'empty'
            WHEN NOT regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'quoting'
            WHEN len(fields) != if(kind = 'ratings', 4, 3) THEN 'field_count'
            WHEN fields[1] IS NULL THEN 'missing'
            WHEN kind != 'ratings' THEN NULL
            WHEN list_count(fields) < 4 THEN 'missing'
            WHEN NOT regexp_full_match(array_to_string(fields, ' '), '\d+ \d+ \d+(\.\d+)? \d+')
                OR list_count(TRY_CAST([fields[1], fields[2], fields[4]] AS BIGINT[])) < 3
                THEN 'not_a_number'
            WHEN TRY_CAST(fields[3] AS DOUBLE) NOT BETWEEN 0.5 AND 5 THEN 'out_of_range'
        END AS reason
    FROM upload_lines
    WHERE kind != '' AND line_no != 1
),
uploaded_ratings AS (
    SELECT file_name, line_no,
        TRY_CAST(fields[1] AS BIGINT) AS user_id,
        TRY_CAST(fields[2] AS BIGINT) AS movie_id,
        TRY_CAST(fields[3] AS DOUBLE) AS rating,
        TRY_CAST(fields[4] AS BIGINT) AS rated_at
    FROM upload_records
    WHERE kind = 'ratings' AND reason IS NULL
)
