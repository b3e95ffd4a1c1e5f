SELECT db_id, object_name AS table_name, column_name, if(min(area) = 'source', 'DRIFT', 'INFO') AS status
FROM db_catalog c
SEMI JOIN ${listed_tables} l ON l.db_id = c.db_id AND l.table_name = c.object_name
WHERE object_kind = 'table' AND area IN ('source', 'target') AND column_name IS NOT NULL
GROUP BY db_id, object_name, column_name
HAVING count(DISTINCT area) = 1
