-- The tables that each database's manifest loads.
SELECT DISTINCT db_id, object_name AS table_name FROM db_catalog WHERE area = 'manifest' AND object_kind = 'load'
