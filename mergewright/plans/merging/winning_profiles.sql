-- The one source profile that is applied for each number.
SELECT *
FROM ${numbered_profile_sources}
WHERE source_table IN ('active', 'all') AND exec_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY source_table, length(id)) = 1
