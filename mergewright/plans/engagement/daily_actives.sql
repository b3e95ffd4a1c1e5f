-- For each reported day, the visitors seen on at least three of the 31 days ending on it.
WITH days AS (
    SELECT DATE '2025-06-15' - back::INTEGER AS activity_date FROM range(241) t (back)
), seen (kind, visitor, seen_on) AS (
    SELECT 'executive', exec_id, created_at::DATE FROM page_views WHERE exec_id IS NOT NULL
    UNION
    SELECT 'company', company_id, created_at::DATE FROM page_views WHERE company_id IS NOT NULL
), active AS (
    SELECT activity_date, kind, visitor
    FROM days JOIN seen ON seen_on BETWEEN activity_date - 30 AND activity_date
    GROUP BY activity_date, kind, visitor
    HAVING count(*) >= 3
)
SELECT activity_date, count(*) FILTER (kind = 'executive') AS active_executives,
       count(*) FILTER (kind = 'company') AS active_companies
FROM days LEFT JOIN active USING (activity_date)
GROUP BY activity_date
