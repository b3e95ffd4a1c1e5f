WITH present AS (
    UNPIVOT (
        SELECT 'page_views' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM page_views
        UNION ALL BY NAME
        SELECT 'executives' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM executives
        UNION ALL BY NAME
        SELECT 'audit_log' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM audit_log
    ) ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled_count
), allowlist (table_name, column_name, listed) AS (
    SELECT 'page_views', unnest(['exec_id', 'company_id', 'path', 'event_at', 'created_at']), true
    UNION ALL
    SELECT 'executives', unnest(['id', 'name', 'status', 'chair', 'job_title', 'approved_at']), true
)
SELECT table_name, column_name,
       CASE WHEN listed IS NULL THEN 'withheld' WHEN row_count IS NULL THEN 'missing' ELSE 'published' END AS outcome,
       CASE WHEN listed THEN row_count END AS row_count,
       CASE WHEN listed THEN filled_count END AS filled_count
FROM present FULL JOIN allowlist USING (table_name, column_name)
