SELECT entry_uuid, party_uuid, p.name AS customer_name, p.document AS customer_document, amount,
       coalesce(paid_and_open[1], 0)::DECIMAL(24, 8) AS paid_amount,
       coalesce(paid_and_open[2], amount)::DECIMAL(24, 8) AS open_amount,
       due_date,
       (DATE '2025-06-15' - due_date)::INTEGER AS days_late,
       CASE WHEN days_late > 90 THEN '90+' WHEN days_late > 60 THEN '61-90'
            WHEN days_late > 30 THEN '31-60' ELSE '0-30' END AS bucket
FROM ${described_entries} e
LEFT JOIN parties p USING (party_uuid)
WHERE e.kind = 'RECEBER' AND e.status = 'OVERDUE' AND due_date IS NOT NULL AND open_amount > 0
