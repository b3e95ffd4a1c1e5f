SELECT created_at::DATE AS period, count(*) AS total_views, count(profile_digits) AS profile_views,
       count(DISTINCT company_id) AS company_visitors,
       count(*) FILTER ((user_agent ILIKE '%tablet%' OR user_agent ILIKE '%mobile%') IS NOT TRUE) AS desktop_views,
       count(*) FILTER (user_agent ILIKE '%mobile%' AND user_agent NOT ILIKE '%tablet%') AS mobile_views,
       count(*) FILTER (user_agent ILIKE '%tablet%') AS tablet_views
FROM ${distinct_views}
GROUP BY ALL
