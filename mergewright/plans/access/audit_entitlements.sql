WITH roles AS (
    SELECT db_id, unnest(['agent_lead', 'agent_worker', 'agent_reader']) AS role_name
    FROM (SELECT DISTINCT db_id FROM db_catalog)
), cases AS (
    SELECT * FROM roles, LATERAL (VALUES
        ('SELECT', 'executives', 'name', true),
        ('SELECT', 'campaigns', 'id', true),
        ('SELECT', 'executives', 'document', false),
        ('SELECT', 'tickets', NULL, false),
        ('DELETE', 'executives', NULL, false),
        ('UPDATE', 'deals', NULL, role_name = 'agent_lead')
    ) checks (privilege, table_name, column_name, expected)
), acts_as (db_id, role_name, grantee) AS (
    SELECT db_id, role_name, role_name FROM roles
    UNION ALL
    SELECT db_id, member_name, role_name FROM ${role_inheritance}
), outcomes AS (
    SELECT *, EXISTS (
        SELECT 1 FROM acts_as a JOIN ${access_entries} g USING (db_id, grantee)
        WHERE a.db_id = c.db_id AND a.role_name = c.role_name AND g.object_kind = 'table'
          AND g.object_name = c.table_name AND g.privilege = c.privilege
          AND (g.column_name IS NULL OR g.column_name = c.column_name)
    ) AS allowed
    FROM cases c
)
SELECT *, if(allowed = expected, 'PASS', 'FAIL') AS status FROM outcomes
