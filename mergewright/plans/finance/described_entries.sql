-- The ledger entries with their month, their category's class and the amounts in their payload.
SELECT e.*, classification, date_trunc('month', coalesce(accrual_date, due_date))::DATE AS "month",
       list_transform(
           json_extract_string(CASE WHEN json_valid(raw_payload) THEN raw_payload END, ['$.pago', '$.nao_pago']),
           lambda found: CASE WHEN regexp_full_match(found, '-?[0-9]+(\.[0-9]+)?') THEN found::DECIMAL(24, 8) END
       ) AS paid_and_open
FROM ledger_entries e
LEFT JOIN ${classify_categories} USING (category_uuid, category_name)
