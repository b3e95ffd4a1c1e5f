WITH per_table AS (
    SELECT db_id, grantee AS role_name, object_name AS table_name,
           string_agg(DISTINCT privilege, ', ' ORDER BY privilege) FILTER (column_name IS NULL) AS table_privileges,
           string_agg(DISTINCT privilege, ', ' ORDER BY privilege) FILTER (column_name IS NOT NULL) AS column_privileges,
           count(DISTINCT column_name) AS granted_columns
    FROM ${access_entries}
    WHERE object_kind = 'table'
    GROUP BY ALL
)
SELECT *, count(*) OVER of_role AS role_tables, (sum(granted_columns) OVER of_role)::BIGINT AS role_columns
FROM per_table
WINDOW of_role AS (PARTITION BY db_id, role_name)
