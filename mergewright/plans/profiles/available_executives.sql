-- The executives who can be offered to a company.
SELECT * FROM executives WHERE NOT is_deleted AND status IN ('active', 'ativo', 'Active', 'ACTIVE')
