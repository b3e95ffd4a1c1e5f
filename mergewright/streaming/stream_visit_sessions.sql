WITH timed AS (
    SELECT DISTINCT id, exec_id, coalesce(event_at, created_at) AS seen_at FROM page_views WHERE exec_id IS NOT NULL
), flagged AS (
    SELECT *, seen_at > lag(seen_at) OVER (PARTITION BY exec_id ORDER BY seen_at, id) + INTERVAL 30 MINUTE AS opens
    FROM timed
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY exec_id ORDER BY seen_at, id) AS visit FROM flagged
)
SELECT exec_id, min(seen_at) AS started_at, max(seen_at) AS ended_at, count(*) AS "views"
FROM numbered
GROUP BY exec_id, visit
