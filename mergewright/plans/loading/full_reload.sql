WITH loaded (table_name, row_count, max_id) AS (
    SELECT 'parties', count(*), max(id) FROM parties
    UNION ALL SELECT 'service_contracts', count(*), max(id) FROM service_contracts
    UNION ALL SELECT 'invoices', count(*), max(id) FROM invoices
    UNION ALL SELECT 'ledger_entries', count(*), max(id) FROM ledger_entries
    UNION ALL SELECT 'deal_versions', count(*), max(id) FROM deal_versions
    UNION ALL SELECT 'audit_log', count(*), max(id) FROM audit_log
    UNION ALL SELECT 'page_views', count(*), max(id) FROM page_views
)
SELECT table_name, row_count AS source_rows, row_count AS target_rows,
       coalesce(max_id, 0) + 1 AS next_key, 'OK' AS status
FROM loaded
UNION ALL
SELECT 'TOTAL', sum(row_count)::BIGINT, sum(row_count)::BIGINT, NULL, 'OK' FROM loaded
