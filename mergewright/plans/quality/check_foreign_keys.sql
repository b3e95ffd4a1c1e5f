WITH unmatched (table_name, column_name, row_id, missing_key) AS (
    SELECT 'invoices', 'contract_uuid', id, contract_uuid
    FROM invoices ANTI JOIN service_contracts USING (contract_uuid)
    UNION ALL
    SELECT 'invoices', 'customer_uuid', id, customer_uuid
    FROM invoices ANTI JOIN parties ON customer_uuid = party_uuid
    UNION ALL
    SELECT 'service_contracts', 'customer_uuid', id, customer_uuid
    FROM service_contracts ANTI JOIN parties ON customer_uuid = party_uuid
    UNION ALL
    SELECT 'ledger_entries', 'party_uuid', id, party_uuid
    FROM ledger_entries ANTI JOIN parties USING (party_uuid)
    UNION ALL
    SELECT 'parties', 'parent_id', child.id, child.parent_id::VARCHAR
    FROM parties child ANTI JOIN parties parent ON child.parent_id = parent.id
)
SELECT * FROM unmatched WHERE missing_key IS NOT NULL
