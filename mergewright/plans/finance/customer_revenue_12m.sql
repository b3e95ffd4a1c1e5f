SELECT customer_uuid, p.name AS customer_name, p.document AS customer_document,
       sum(amount)::DECIMAL(25, 2) AS revenue, count(*) AS invoice_count,
       min(invoice_date) AS first_invoice, max(invoice_date) AS last_invoice
FROM ${valid_invoices}
LEFT JOIN parties p ON p.party_uuid = customer_uuid
WHERE customer_uuid IS NOT NULL AND invoice_date >= DATE '2024-06-15'
GROUP BY ALL
