SELECT date_trunc('month', created_at)::DATE AS "month", count(*) AS new_companies,
       (sum(count(*)) OVER (ORDER BY "month"))::BIGINT AS total_companies
FROM parties
WHERE kind = 'company' AND status = 'active'
GROUP BY "month"
