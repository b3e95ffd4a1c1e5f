WITH months AS (
    SELECT date_trunc('month', activity_date)::DATE AS period, count(*) AS day_count,
           20000000 * sum(active_companies) AS doubled_units
    FROM ${daily_actives}
    GROUP BY ALL
)
SELECT period, strftime(base."month", '%Y-%-m') AS "month",
       (((doubled_units + day_count) // (2 * day_count))::BIGINT * 0.0000001)::DECIMAL(20, 7) AS avg_active_users,
       total_companies,
       (((doubled_units + day_count * total_companies) // (2 * day_count * total_companies))::BIGINT
        * 0.0000001)::DECIMAL(20, 7) AS percent_active
FROM months LEFT JOIN ${cumulative_company_base} base ON base."month" = period
