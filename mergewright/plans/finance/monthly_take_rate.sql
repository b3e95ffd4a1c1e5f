SELECT "month", total_volume, accrual_commission,
       CASE WHEN total_volume > 0 THEN
           sign(accrual_commission)
           * ((abs(accrual_commission) * 2000000 + total_volume * 100)::HUGEINT // (total_volume * 200)::HUGEINT)::BIGINT
           * 0.0001
       END::DECIMAL(25, 4) AS take_rate
FROM ${monthly_payment_volume}
LEFT JOIN ${monthly_commission} USING ("month")
WHERE "month" < DATE '2025-06-01'
