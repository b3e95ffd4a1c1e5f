WITH names AS (
    SELECT db_id, object_name AS table_name, list(area || ' ' || object_kind) AS seen,
           'manifest exclude' IN seen OR left(table_name, 3) IN ('ca_', 'ac_') AS set_aside
    FROM db_catalog
    GROUP BY db_id, object_name
), verdicts AS (
    SELECT db_id, 'source' AS area, table_name,
           CASE WHEN 'source table' NOT IN seen THEN 'missing'
                WHEN 'manifest load' IN seen THEN 'loaded'
                WHEN set_aside THEN 'excluded'
                WHEN regexp_matches(table_name, '_(bak|backup)_[0-9]{8}\z') THEN 'backup'
                ELSE 'undecided' END AS verdict
    FROM names WHERE list_has_any(seen, ['source table', 'manifest load'])
    UNION ALL
    SELECT db_id, 'target', table_name, 'reserved' FROM names WHERE set_aside AND 'target table' IN seen
)
SELECT *, CASE WHEN verdict IN ('missing', 'undecided', 'reserved') THEN 'ERROR'
               WHEN verdict = 'backup' THEN 'WARN'
               ELSE 'OK' END AS status
FROM verdicts
