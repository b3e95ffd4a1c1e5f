SELECT id, invoice_uuid,
       min(id) OVER (PARTITION BY customer_uuid, contract_uuid, invoice_date, amount) AS original_id,
       customer_uuid, contract_uuid, invoice_date, amount
FROM ${valid_invoices}
WHERE customer_uuid IS NOT NULL AND invoice_date IS NOT NULL AND amount IS NOT NULL
QUALIFY id > original_id
