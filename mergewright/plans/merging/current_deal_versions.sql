SELECT deal_id, id, version, exec_id, person_role, active_rows
FROM ${winning_deal_versions}
