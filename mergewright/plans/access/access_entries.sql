-- The access list entries of the main area, one per row.
SELECT db_id, object_kind, object_name, column_name, entry.grantee, entry.privilege
FROM (SELECT *, unnest(acl) AS entry FROM db_catalog WHERE area = 'main')
WHERE entry.grantee IS NOT NULL AND entry.privilege IS NOT NULL
