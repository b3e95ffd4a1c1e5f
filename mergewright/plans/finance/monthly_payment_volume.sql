WITH terms ("month", billed, paid_outside) AS (
    SELECT "month", amount, NULL FROM ${valid_invoices}
    UNION ALL
    SELECT "month", NULL, amount FROM ${described_entries} WHERE kind = 'PAGAR' AND classification = 'descentralizado'
)
SELECT "month",
       coalesce(sum(billed), 0)::DECIMAL(25, 2) AS invoiced,
       coalesce(sum(paid_outside), 0)::DECIMAL(25, 2) AS decentralised,
       (invoiced + decentralised)::DECIMAL(25, 2) AS total_volume
FROM terms
WHERE "month" IS NOT NULL
GROUP BY "month"
