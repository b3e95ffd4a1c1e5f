SELECT contract_uuid, c.customer_uuid, total_value, recurring_value,
       coalesce(sum(amount), 0)::DECIMAL(25, 2) AS invoiced_total, count(i.id) AS invoice_count,
       min(invoice_date) AS first_invoice, max(invoice_date) AS last_invoice
FROM service_contracts c
LEFT JOIN ${valid_invoices} i USING (contract_uuid)
GROUP BY ALL
