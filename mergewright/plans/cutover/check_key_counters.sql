SELECT db_id, object_name AS table_name, column_name, counter_value,
       coalesce(c.max_key, 0) AS max_key,
       coalesce(c.max_key, 0) + 1 AS next_key,
       if(counter_value < coalesce(c.max_key, 0), 'ERROR', 'OK') AS status,
       count(*) FILTER (status = 'ERROR') OVER (PARTITION BY db_id) AS counters_behind
FROM db_catalog c
WHERE area = 'target' AND object_kind = 'table' AND column_name IS NOT NULL AND counter_value IS NOT NULL
