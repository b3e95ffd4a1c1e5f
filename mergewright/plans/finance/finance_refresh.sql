WITH totals (report, row_count, total) AS (
    SELECT 'renewing_contracts', count(*), sum(recurring_value)::DECIMAL(34, 8)
    FROM ${renewing_contracts}
    UNION ALL
    SELECT 'active_recurring_contracts', count(*), sum(recurring_value)::DECIMAL(34, 8)
    FROM ${active_recurring_contracts}
    UNION ALL
    SELECT 'monthly_commission', count(*), sum(accrual_commission)::DECIMAL(34, 8)
    FROM ${monthly_commission}
    UNION ALL
    SELECT 'monthly_take_rate', count(*), sum(accrual_commission)::DECIMAL(34, 8)
    FROM ${monthly_take_rate}
    UNION ALL
    SELECT 'contract_lifetime_value', count(*), sum(invoiced_total)::DECIMAL(34, 8)
    FROM ${contract_lifetime_value}
    UNION ALL
    SELECT 'receivables_aging', count(*), sum(open_amount)::DECIMAL(34, 8)
    FROM ${receivables_aging}
    UNION ALL
    SELECT 'monthly_payouts', count(*), sum(total_amount)::DECIMAL(34, 8)
    FROM ${monthly_payouts}
    UNION ALL
    SELECT 'monthly_payment_volume', count(*), sum(total_volume)::DECIMAL(34, 8)
    FROM ${monthly_payment_volume}
    UNION ALL
    SELECT 'customer_revenue_12m', count(*), sum(revenue)::DECIMAL(34, 8)
    FROM ${customer_revenue_12m}
)
SELECT report, row_count, coalesce(total, 0)::DECIMAL(34, 8) AS control_total FROM totals
UNION ALL
SELECT 'classify_categories', count(*), NULL FROM ${classify_categories}
