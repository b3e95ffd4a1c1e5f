WITH kept AS (
    SELECT DISTINCT db_id, object_name AS table_name, column_name
    FROM ${access_entries}
    WHERE object_kind = 'table' AND grantee = 'service_user' AND privilege = 'SELECT'
      AND object_name NOT IN ('bank_accounts', 'tickets', 'ticket_comments')
      AND (object_name = 'executives' AND column_name IN ('document', 'oauth_token', 'oauth_expires')) IS NOT TRUE
)
SELECT db_id, unnest(['team_lead', 'worker', 'reader']) AS role_name, table_name, column_name,
       count(DISTINCT table_name) FILTER (column_name IS NOT NULL) OVER (PARTITION BY db_id) >= 21 AS accepted
FROM kept
