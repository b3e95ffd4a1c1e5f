WITH RECURSIVE links AS (
    SELECT DISTINCT db_id, grantee, object_name FROM ${access_entries}
    WHERE object_kind = 'role' AND privilege = 'INHERIT' AND grantee != object_name
), routes AS (
    SELECT db_id, [grantee, object_name] AS route FROM links
    UNION ALL
    SELECT r.db_id, list_append(route, object_name)
    FROM routes r JOIN links l ON l.db_id = r.db_id AND l.grantee = route[-1]
    WHERE NOT list_contains(route, object_name)
)
SELECT db_id, route[1] AS member_name, route[-1] AS role_name, (min(len(route)) - 1)::INTEGER AS depth
FROM routes
GROUP BY ALL
