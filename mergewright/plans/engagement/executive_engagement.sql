WITH visits AS (
    SELECT exec_id, max(created_at) AS last_seen_at,
           count(DISTINCT id) FILTER (created_at::DATE >= DATE '2025-05-16') AS view_count,
           count(DISTINCT created_at::DATE) FILTER (created_at::DATE >= DATE '2025-05-16') AS day_count
    FROM page_views WHERE created_at::DATE <= DATE '2025-06-15'
    GROUP BY exec_id
)
SELECT e.id AS exec_id, coalesce(view_count, 0) AS recent_views, coalesce(day_count, 0)::INTEGER AS recent_days,
       recent_days >= 3 AS is_engaged, last_seen_at,
       (SELECT count(*) FROM audit_log a
        WHERE item_type = 'Executive' AND item_id = e.id AND event = 'update'
          AND a.created_at::DATE <= DATE '2025-06-15') AS saves,
       (SELECT min(t.created_at) FROM ${status_transitions} t
        WHERE item_id = e.id AND new_status = 'active' AND t.created_at::DATE <= DATE '2025-06-15') AS first_activated_at
FROM executives e LEFT JOIN visits v ON v.exec_id = e.id
