SELECT DISTINCT category_uuid, category_name,
       CASE WHEN category_name ILIKE '%descentraliz%' OR category_name ILIKE '%fora%sistema%'
                 OR category_name ILIKE '%extra%conta%' THEN 'descentralizado'
            WHEN category_name ILIKE '%centraliz%' OR category_name ILIKE '%repasse%chief%' THEN 'centralizado'
            ELSE 'outros' END AS classification
FROM ledger_entries
WHERE category_uuid IS NOT NULL AND category_name IS NOT NULL
