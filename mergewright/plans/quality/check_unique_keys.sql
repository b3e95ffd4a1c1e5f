WITH key_rows (rule_name, key_values) AS (
    SELECT 'view_id', [id::VARCHAR] FROM page_views
    UNION ALL SELECT 'executive_document', [document] FROM executives
    UNION ALL SELECT 'deal_contact', [org_document, person_name] FROM deals
    UNION ALL SELECT 'deal_version', [deal_id::VARCHAR, version::VARCHAR] FROM deal_versions
    UNION ALL SELECT 'one_active_version', [deal_id::VARCHAR] FROM deal_versions WHERE is_active
)
SELECT rule_name, key_values, count(*) AS row_count
FROM key_rows
WHERE list_count(key_values) = len(key_values)
GROUP BY ALL
HAVING count(*) > 1
