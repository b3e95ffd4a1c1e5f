SELECT crm_id AS deal_id,
       (SELECT coalesce(max(id), 0) FROM deal_versions) + row_number() OVER (ORDER BY created_at, crm_id) AS id,
       created_at
FROM deals
WHERE crm_id NOT IN (SELECT deal_id FROM deal_versions)
