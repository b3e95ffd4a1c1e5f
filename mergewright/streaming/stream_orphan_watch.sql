WITH numbered AS (
    SELECT *, CASE WHEN regexp_full_match(exec_id, '[0-9]+') THEN TRY_CAST(exec_id AS BIGINT) END AS exec_number
    FROM deal_versions
)
SELECT id, 'deal_id' AS column_name, deal_id::VARCHAR AS reference, 'orphan' AS problem
FROM numbered ANTI JOIN deals ON crm_id = deal_id
UNION ALL
SELECT v.id, 'exec_id', exec_id, if(exec_number IS NULL, 'malformed', 'orphan')
FROM numbered v ANTI JOIN executives e ON e.id = exec_number
WHERE exec_id IS NOT NULL
