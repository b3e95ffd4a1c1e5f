SELECT db_id, captured_at, pid, place::INTEGER AS lock_number, role_name,
       wanted.lock_type, wanted.relation, wanted.mode, blockers[1] AS waiting_for_pid, "statement"
FROM (SELECT *, unnest(locks) AS wanted, generate_subscripts(locks, 1) AS place FROM ${distinct_sessions})
WHERE NOT wanted.granted
