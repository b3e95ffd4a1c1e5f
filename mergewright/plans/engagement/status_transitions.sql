WITH parsed AS (
    SELECT *, regexp_extract(object_changes, '\nstatus:\n-(?: ([^\n]*))?\n-(?: ([^\n]*))?', ['was', 'became']) AS sides
    FROM audit_log
    WHERE item_type = 'Executive' AND contains(object_changes, chr(10) || 'status:' || chr(10))
)
SELECT id, item_type, item_id, event, created_at, whodunnit,
       nullif(trim(sides.was, ' '), '') AS old_status, nullif(trim(sides.became, ' '), '') AS new_status
FROM parsed
