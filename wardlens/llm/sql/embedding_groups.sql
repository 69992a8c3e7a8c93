-- DuckDB: each embedding's links at a cosine of 0.9 or more, by comparing all pairs, and its group.
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable AS one JOIN usable AS other ON one.vec_id != other.vec_id
    WHERE if(len(one.vector) = len(other.vector),
             list_cosine_similarity(one.vector, other.vector), 0) >= 0.9
), reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT partner, origin FROM reached JOIN links USING (vec_id) WHERE origin < partner
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached
GROUP BY vec_id
