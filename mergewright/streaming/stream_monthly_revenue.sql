SELECT "month", coalesce(sum(amount), 0)::DECIMAL(25, 2) AS revenue, count(*) AS invoice_count,
       count(*) FILTER (created_at >= "month" + INTERVAL 1 MONTH) AS late_count
FROM ${valid_invoices}
WHERE "month" IS NOT NULL
GROUP BY "month"
