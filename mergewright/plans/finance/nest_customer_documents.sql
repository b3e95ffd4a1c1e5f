WITH lists AS (
    SELECT party_uuid, name,
           (SELECT coalesce(list({'id': c.id, 'status': c.status, 'start_date': start_date}
                                 ORDER BY start_date NULLS LAST, c.id), [])
            FROM service_contracts c WHERE c.customer_uuid = party_uuid) AS contracts,
           (SELECT coalesce(list({'id': i.id, 'issue_date': issue_date, 'amount': amount}
                                 ORDER BY issue_date NULLS LAST, i.id), [])
            FROM invoices i WHERE i.customer_uuid = party_uuid) AS invoices
    FROM parties
)
SELECT party_uuid, name, len(contracts) AS contract_count, len(invoices) AS invoice_count, contracts, invoices
FROM lists
