WITH RECURSIVE waits AS (
    SELECT DISTINCT db_id, captured_at, pid, blockers[1] AS blocker FROM db_sessions WHERE blockers[1] IS NOT NULL
), below_root AS (
    SELECT w.db_id, w.captured_at, w.pid, w.blocker AS root_pid, 1 AS depth
    FROM waits w ANTI JOIN waits b ON (b.db_id, b.captured_at, b.pid) = (w.db_id, w.captured_at, w.blocker)
    UNION ALL
    SELECT w.db_id, w.captured_at, w.pid, root_pid, depth + 1
    FROM waits w JOIN below_root b ON (b.db_id, b.captured_at, b.pid) = (w.db_id, w.captured_at, w.blocker)
)
SELECT db_id, captured_at, pid, root_pid, depth,
       nullif(count(root_pid) OVER (PARTITION BY db_id, captured_at, root_pid), 0) AS root_waiters,
       root_pid IS NULL AS deadlocked
FROM waits LEFT JOIN below_root USING (db_id, captured_at, pid)
