SELECT contract_uuid, customer_uuid, customer_name, periodicity, start_date, end_date, recurring_value, status
FROM service_contracts
WHERE recurring_value > 0
  AND (end_date < DATE '2025-06-15') IS NOT TRUE
  AND (upper(status) IN ('CANCELADO', 'CANCELLED', 'ENCERRADO', 'FINALIZADO', 'INATIVO')) IS NOT TRUE
