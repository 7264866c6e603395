WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS parts FROM embeddings
    WHERE len([part FOR part IN embedding IF isfinite(part)]) = len(embedding)
        AND len([part FOR part IN embedding IF part != 0]) > 0),
links AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label)
    WHERE x.vec_id != y.vec_id
        AND if(len(x.parts) = len(y.parts), list_cosine_similarity(x.parts, y.parts), 0) >= 0.98),
reachable AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION SELECT vec_id, b FROM reachable JOIN links ON a = reached)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reachable GROUP BY vec_id
