WITH RECURSIVE listed AS ${listed_tables}, foreign_keys AS (
    SELECT db_id, object_name AS table_name, references_table AS parent
    FROM db_catalog WHERE area = 'target' AND object_kind = 'table'
), links AS (
    SELECT f.* FROM foreign_keys f
    JOIN listed USING (db_id, table_name)
    JOIN listed p ON p.db_id = f.db_id AND p.table_name = f.parent
    WHERE f.parent != f.table_name
), reaches AS (
    SELECT * FROM links
    UNION
    SELECT r.db_id, r.table_name, l.parent FROM reaches r JOIN links l ON l.db_id = r.db_id AND l.table_name = r.parent
), behind_cycle AS (
    SELECT r.db_id, r.table_name FROM reaches r
    JOIN reaches c ON c.db_id = r.db_id AND c.table_name = r.parent AND c.parent = c.table_name
), walks AS (
    SELECT db_id, table_name, table_name AS reached, 0 AS steps FROM listed ANTI JOIN behind_cycle USING (db_id, table_name)
    UNION
    SELECT w.db_id, w.table_name, l.parent, w.steps + 1
    FROM walks w JOIN links l ON l.db_id = w.db_id AND l.table_name = w.reached
)
SELECT db_id, table_name,
       (SELECT max(steps) FROM walks w WHERE w.db_id = t.db_id AND w.table_name = t.table_name) AS load_level,
       EXISTS (SELECT 1 FROM foreign_keys f ANTI JOIN listed USING (db_id, table_name)
               WHERE f.db_id = t.db_id AND f.parent = t.table_name) AS blocked
FROM listed t
