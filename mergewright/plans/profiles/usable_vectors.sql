-- The embeddings that have a direction.
SELECT id, chair, updated_at, embedding::DOUBLE[] AS vector
FROM executives
WHERE len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32 AND len([x FOR x IN embedding IF x != 0]) > 0
