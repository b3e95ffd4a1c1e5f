WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_uuid ORDER BY issue_date NULLS LAST, id) AS place
    FROM invoices SEMI JOIN parties ON party_uuid = customer_uuid
)
SELECT customer_uuid AS party_uuid, (place + 99) // 100 AS page,
       list({'id': id, 'issue_date': issue_date, 'amount': amount} ORDER BY place) AS invoices
FROM numbered
GROUP BY ALL
