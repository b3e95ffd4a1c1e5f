SELECT t.item_id AS exec_id, last(new_status ORDER BY t.created_at NULLS FIRST, id) AS status,
       max(t.created_at) AS changed_at, count(*) AS changes
FROM ${status_transitions} t JOIN audit_log USING (id)
WHERE regexp_matches(object_changes, '\nstatus:\n-( [^\n]*)?\n-')
GROUP BY t.item_id
