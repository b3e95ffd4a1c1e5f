SELECT db_id, captured_at, role_name, application, count(*) AS connections,
       count(*) FILTER (state = 'active') AS active,
       count(*) FILTER (starts_with(state, 'idle in transaction')) AS idle_in_transaction
FROM ${distinct_sessions}
WHERE backend_type = 'client backend'
GROUP BY ALL
