WITH entries AS (
    SELECT *, kind = 'PAGAR' AND classification = 'centralizado' AS is_payout FROM ${described_entries}
), terms ("month", term, amount) AS (
    SELECT "month", 'invoiced', amount FROM ${valid_invoices}
    UNION ALL
    SELECT "month", 'owed', amount FROM entries WHERE is_payout
    UNION ALL
    SELECT date_trunc('month', accrual_date)::DATE, if(kind = 'RECEBER', 'received', 'paid'), paid_and_open[1]
    FROM entries
    WHERE status = 'ACQUITTED' AND paid_and_open[1] IS NOT NULL AND (kind = 'RECEBER' OR is_payout)
)
SELECT "month",
       coalesce(sum(amount) FILTER (term = 'invoiced'), 0)::DECIMAL(25, 2) AS accrual_revenue,
       coalesce(sum(amount) FILTER (term = 'owed'), 0)::DECIMAL(25, 2) AS accrual_payout,
       (accrual_revenue - accrual_payout)::DECIMAL(25, 2) AS accrual_commission,
       coalesce(sum(amount) FILTER (term = 'received'), 0)::DECIMAL(32, 8) AS cash_revenue,
       coalesce(sum(amount) FILTER (term = 'paid'), 0)::DECIMAL(32, 8) AS cash_payout,
       (cash_revenue - cash_payout)::DECIMAL(32, 8) AS cash_commission
FROM terms
WHERE "month" IS NOT NULL
GROUP BY "month"
