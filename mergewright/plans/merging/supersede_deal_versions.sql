WITH changed AS (
    SELECT * FROM deals WHERE updated_at >= TIMESTAMP '2025-06-01' AND deleted_at IS NULL
), earlier AS (
    SELECT *, coalesce(is_active AND deal_id IN (SELECT crm_id FROM changed), false) AS retired
    FROM deal_versions
)
SELECT id, deal_id, version, if(retired, false, is_active) AS is_active, person_role,
       if(retired, TIMESTAMP '2025-07-01', updated_at) AS updated_at,
       if(retired, 'retired', 'kept') AS "action"
FROM earlier
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM deal_versions) + row_number() OVER (ORDER BY crm_id),
       crm_id,
       (SELECT coalesce(max(version), 0) + 1 FROM deal_versions WHERE deal_id = crm_id),
       true, person_role, TIMESTAMP '2025-07-01', 'added'
FROM changed
