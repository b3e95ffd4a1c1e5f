WITH openings AS (
    SELECT opening_id, [coalesce(x, 0)::DOUBLE FOR x IN embedding] AS vector,
           len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32 AND len([x FOR x IN embedding IF x <> 0]) > 0 AS usable,
           [nullif(strip_accents(lower(trim(text, ' '))), '') FOR text IN [chair, title, industry]] AS wanted
    FROM job_openings
), pool AS (
    SELECT id, [coalesce(x, 0)::DOUBLE FOR x IN embedding] AS vector, id IN (SELECT id FROM ${usable_vectors}) AS usable,
           id IN (SELECT id FROM ${available_executives}) AS available,
           [[strip_accents(lower(trim(text, ' '))) FOR text IN texts]
            FOR texts IN [[chair], list_concat([job_title], all_job_titles), string_split(industries_experience, ',')]] AS offered,
           least(greatest(quality_score::DOUBLE / 100, 0), 1) AS quality
    FROM executives
), pairs AS (
    SELECT opening_id, id AS exec_id,
           CASE WHEN o.usable AND p.usable THEN list_cosine_similarity(o.vector, p.vector) ELSE 0 END AS similarity,
           available,
           coalesce(list_contains(offered[1], wanted[1]), false) AS same_chair,
           coalesce(list_contains(offered[2], wanted[2]), false) AS held_title,
           coalesce(list_contains(offered[3], wanted[3]), false) AS knows_industry,
           quality,
           0.4 * similarity + 0.2 * available::INT + 0.15 * same_chair::INT + 0.1 * held_title::INT
               + 0.1 * knows_industry::INT + 0.05 * quality AS fit
    FROM openings o CROSS JOIN pool p
)
SELECT opening_id, (row_number() OVER (PARTITION BY opening_id ORDER BY round(pairs.fit, 12) DESC, exec_id))::INT AS position,
       * EXCLUDE (opening_id) REPLACE (round(fit, 9) AS fit)
FROM pairs
QUALIFY position <= 10
