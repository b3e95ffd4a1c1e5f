SELECT db_id,
       string_agg(DISTINCT object_name, ',' ORDER BY object_name)
           FILTER (object_kind = 'marker' AND area = 'source') AS source_marker,
       string_agg(DISTINCT object_name, ',' ORDER BY object_name)
           FILTER (object_kind = 'marker' AND area = 'target') AS target_marker,
       if(source_marker = target_marker, 'OK', 'INFO') AS status,
       coalesce(target_marker, '106_step') AS marker_after_load
FROM db_catalog
GROUP BY db_id
