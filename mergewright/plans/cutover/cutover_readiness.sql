WITH findings (db_id, finding) AS (
    SELECT db_id, NULL FROM db_catalog
    UNION ALL SELECT db_id, 'manifest ' || status FROM ${manifest_audit}
    UNION ALL SELECT db_id, 'drift' FROM ${schema_drift} WHERE status = 'DRIFT'
    UNION ALL SELECT db_id, 'blocked' FROM ${load_order} WHERE blocked
    UNION ALL SELECT db_id, 'behind' FROM ${check_key_counters} WHERE status = 'ERROR'
)
SELECT db_id,
       count(*) FILTER (finding = 'manifest ERROR') AS manifest_errors,
       count(*) FILTER (finding = 'manifest WARN') AS backup_warnings,
       count(*) FILTER (finding = 'drift') AS drift_columns,
       count(*) FILTER (finding = 'blocked') AS blocked_tables,
       count(*) FILTER (finding = 'behind') AS counters_behind,
       if(greatest(manifest_errors, drift_columns, blocked_tables, counters_behind) = 0, 'GO', 'NO_GO') AS verdict
FROM findings
GROUP BY db_id
