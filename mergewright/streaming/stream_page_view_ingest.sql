SELECT created_at::DATE AS view_date, count(*) AS "views",
       count(*) FILTER (exec_id IS NOT NULL OR company_id IS NOT NULL) AS signed_in_views,
       count(*) FILTER (created_at > event_at + INTERVAL 1 HOUR) AS late_views,
       min(id) AS min_id, max(id) AS max_id
FROM ${distinct_views}
GROUP BY ALL
