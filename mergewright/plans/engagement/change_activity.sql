SELECT event, count(*) AS changes, count(DISTINCT item_id) AS executives,
       min(created_at) AS first_change, max(created_at) AS last_change
FROM audit_log
WHERE item_type = 'Executive'
GROUP BY event
