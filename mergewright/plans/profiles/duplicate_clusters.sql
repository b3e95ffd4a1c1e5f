WITH RECURSIVE pairs AS (
    SELECT left_id, right_id FROM ${fuzzy_duplicate_names}
    UNION
    SELECT a.id, b.id FROM executives a JOIN executives b USING (document) WHERE document != ''
), links AS (
    SELECT left_id, right_id FROM pairs UNION SELECT right_id, left_id FROM pairs
), reaches AS (
    SELECT id, id AS other FROM executives
    UNION
    SELECT id, right_id FROM reaches JOIN links ON left_id = other
)
SELECT r.id, min(other) AS cluster_id, count(*) AS cluster_size, first(other ORDER BY created_at, other) AS keep_id
FROM reaches r JOIN executives e ON e.id = other
GROUP BY r.id
