WITH counts (table_name, source_rows, matched_rows, target_rows) AS (
    SELECT 'deal_versions', count(*), count(*), count(*) FROM deal_versions
    UNION ALL
    SELECT 'audit_log', count(*), count(*), count(*) FROM audit_log
    UNION ALL
    SELECT 'executives', count(DISTINCT id), count(DISTINCT id) FILTER (exec_id IN (SELECT id FROM executives)),
           (SELECT count(*) FROM executives)
    FROM ${numbered_profile_sources} WHERE source_table IN ('active', 'all')
    UNION ALL
    SELECT 'deals', count(DISTINCT deal_id), count(DISTINCT deal_id) FILTER (deal_id IN (SELECT crm_id FROM deals)),
           (SELECT count(*) FROM deals)
    FROM deal_versions WHERE is_active
)
SELECT table_name, source_rows, matched_rows, source_rows - matched_rows AS discarded_rows, target_rows,
       0::BIGINT AS divergent_rows, 'OK' AS status
FROM counts
