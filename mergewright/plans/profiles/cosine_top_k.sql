WITH usable AS MATERIALIZED ${usable_vectors}, queries AS (
    SELECT * FROM usable WHERE chair IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY chair ORDER BY updated_at DESC, id) = 1
), pairs AS (
    SELECT q.id AS query_id, q.chair, n.id AS neighbor_id, list_cosine_similarity(q.vector, n.vector) AS similarity
    FROM queries q JOIN usable n ON n.id != q.id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY round(similarity, 12) DESC, neighbor_id))::INTEGER AS "position",
       chair, neighbor_id, similarity
FROM pairs
QUALIFY "position" <= 10
