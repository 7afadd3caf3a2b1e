-- Links between vectors of one label with a cosine of 0.93 or more, and their components.
WITH RECURSIVE linkable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM linkable a JOIN linkable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
),
reached(vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    WHERE vec_id NOT IN (SELECT vec_id FROM links WHERE other < vec_id)
    UNION
    SELECT other, origin FROM reached JOIN links USING (vec_id)
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id,
       min(origin) = vec_id AS kept
FROM reached
GROUP BY vec_id
