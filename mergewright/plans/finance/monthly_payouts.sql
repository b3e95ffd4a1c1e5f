SELECT "month", party_uuid, category_name, classification, p.name AS payee_name, p.document AS payee_document,
       sum(amount)::DECIMAL(25, 2) AS total_amount, count(*) AS entry_count
FROM ${described_entries} e
LEFT JOIN parties p USING (party_uuid)
WHERE e.kind = 'PAGAR' AND classification != 'outros' AND "month" IS NOT NULL
GROUP BY ALL
