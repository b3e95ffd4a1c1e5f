SELECT id, crm_id, title, person_role, updated_at, "matched", notes, files, origin, utm_source
FROM ${merged_deals}
