SELECT org_document, person_name,
       first(org_name ORDER BY created_at, id) AS org_name,
       last(person_email ORDER BY created_at, id) AS person_email,
       last(person_role ORDER BY created_at, id) AS person_role,
       last(source_name ORDER BY created_at, id) AS source_name,
       count(*)::INTEGER AS version,
       true AS is_active,
       min(created_at) AS created_at,
       max(created_at) AS updated_at
FROM deals
WHERE org_document IS NOT NULL AND person_name IS NOT NULL AND org_name IS NOT NULL
GROUP BY org_document, person_name
