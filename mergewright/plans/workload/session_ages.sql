SELECT db_id, captured_at, pid, role_name, state,
       epoch_us(captured_at) - epoch_us(coalesce(query_start, backend_start)) AS age_micros, "statement",
       (row_number() OVER (PARTITION BY db_id, captured_at ORDER BY state NULLS LAST, query_start NULLS LAST, pid))::INTEGER
           AS "position"
FROM ${distinct_sessions}
WHERE backend_type = 'client backend'
