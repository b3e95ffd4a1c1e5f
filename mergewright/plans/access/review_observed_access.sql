WITH sessions AS (
    SELECT DISTINCT db_id, captured_at, pid, role_name,
           [lower(string_split(run, '.')[-1]) FOR run IN regexp_extract_all(query_text, '[A-Za-z0-9_.]+')] AS words
    FROM db_sessions
    WHERE backend_type = 'client backend' AND role_name IS NOT NULL
), named AS (
    SELECT db_id, captured_at, pid, role_name, words[place] AS table_name,
           CASE WHEN words[place - 1] = 'into' THEN 'INSERT'
                WHEN words[place - 1] = 'update' THEN 'UPDATE'
                WHEN words[place - 1] = 'from' AND place > 2 AND words[place - 2] = 'delete' THEN 'DELETE'
                WHEN words[place - 1] IN ('from', 'join') THEN 'SELECT' END AS privilege
    FROM (SELECT *, unnest(range(2, len(words) + 1)) AS place FROM sessions)
), used AS (
    SELECT db_id, role_name, table_name, privilege,
           count(DISTINCT (captured_at, pid)) AS sightings, max(captured_at) AS last_seen_at
    FROM named
    SEMI JOIN (SELECT db_id, object_name AS table_name FROM db_catalog WHERE area = 'main' AND object_kind = 'table')
        USING (db_id, table_name)
    WHERE privilege IS NOT NULL
    GROUP BY ALL
), grantees AS (
    SELECT db_id, role_name, role_name AS grantee FROM sessions
    UNION
    SELECT s.db_id, s.role_name, i.role_name
    FROM sessions s JOIN ${role_inheritance} i ON i.db_id = s.db_id AND i.member_name = s.role_name
), held AS (
    SELECT DISTINCT db_id, role_name, object_name AS table_name, privilege, true AS is_held
    FROM grantees JOIN ${access_entries} USING (db_id, grantee)
    WHERE object_kind = 'table' AND privilege IN ('SELECT', 'INSERT', 'UPDATE', 'DELETE')
)
SELECT db_id, role_name, table_name, privilege, coalesce(sightings, 0) AS sightings, last_seen_at,
       CASE WHEN is_held IS NULL THEN 'ungranted' WHEN used.sightings IS NULL THEN 'unused' ELSE 'needed' END AS verdict
FROM used FULL JOIN held USING (db_id, role_name, table_name, privilege)
