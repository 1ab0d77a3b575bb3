-- DuckDB has no CRC-32, so `documents` must come with its `held_out` column.
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, held_out, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS lowered
    FROM documents
),
tokens AS MATERIALIZED (
    SELECT row_no, doc_id, held_out,
        unnest(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM texts
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT
    doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row_no, doc_id, held_out, n
