-- The invoices that count, with the day and month that each counts on.
SELECT *, coalesce(accrual_date, issue_date) AS invoice_date, date_trunc('month', invoice_date)::DATE AS "month"
FROM invoices
WHERE coalesce(status, '') NOT IN
      ('CANCELADA', 'CANCELLED', 'INUTILIZADA', 'INUTILIZED', 'REJEITADA', 'REJECTED', 'NEGADA', 'NEGATED')
