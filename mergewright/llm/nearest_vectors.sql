WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT query.vec_id AS query_id,
       (row_number() OVER (PARTITION BY query.vec_id ORDER BY list_dot_product(query.vector, other.vector) DESC, other.vec_id))::INT AS rank,
       other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
WHERE query.vec_id % 50 = 0
QUALIFY rank <= 5
