WITH dated AS (
    SELECT *, list_transform(
        json_extract_string(CASE WHEN json_valid(raw_payload) THEN raw_payload END,
                            ['$.data_proxima_emissao', '$.data_proximo_vencimento', '$.data_ultima_emissao']),
        lambda found: CASE WHEN regexp_full_match(found, '\d{4}-\d\d-\d\d') THEN TRY_CAST(found AS DATE) END
    ) AS dates
    FROM service_contracts
)
SELECT contract_uuid, customer_uuid, customer_name, p.document AS customer_document, recurring_value,
       dates[1] AS next_issue, dates[2] AS next_due, dates[3] AS last_issue,
       contract_uuid IN (SELECT contract_uuid FROM invoices
                         WHERE coalesce(accrual_date, issue_date) >= DATE '2025-05-16') IS TRUE AS invoiced_this_cycle
FROM dated c
LEFT JOIN parties p ON p.party_uuid = c.customer_uuid
WHERE upper(c.status) = 'ATIVO' AND recurring_value > 0 AND dates[1] BETWEEN DATE '2025-06-15' AND DATE '2025-09-15'
