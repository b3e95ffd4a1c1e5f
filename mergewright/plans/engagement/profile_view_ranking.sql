SELECT e.id AS viewed_id, count(*) AS view_count, count(DISTINCT company_id) AS companies,
       rank() OVER (ORDER BY count(*) DESC) AS demand_rank
FROM ${distinct_views}
JOIN executives e ON e.id = TRY_CAST(profile_digits AS BIGINT)
WHERE company_id IS NOT NULL
GROUP BY e.id
