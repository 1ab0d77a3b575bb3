WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id, embedding::DOUBLE[] AS v FROM embeddings
),
usable AS MATERIALIZED (
    SELECT * FROM vectors
    WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v)
        AND len(list_filter(v, lambda x: x != 0)) > 0
),
links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other FROM usable a JOIN usable b ON a.row_no != b.row_no
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.95 END
),
reached(row_no, vec_id) AS (
    SELECT row_no, vec_id FROM vectors
    UNION
    SELECT other, vec_id FROM reached JOIN links USING (row_no)
),
components AS (SELECT row_no, min(vec_id) AS component_id FROM reached GROUP BY row_no)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.row_no = vectors.row_no) AS n_links,
    component_id,
    vec_id IS NOT DISTINCT FROM component_id AS kept
FROM vectors JOIN components USING (row_no)
