SELECT lower(trim(person_email, ' ')) AS dedupe_key,
       first(person_name ORDER BY created_at, id) AS person_name,
       first(org_name ORDER BY created_at, id) AS org_name,
       last(raw_payload ORDER BY created_at, id) AS payload,
       count(*) AS submissions,
       min(created_at) AS created_at,
       max(created_at) AS updated_at
FROM deals
WHERE source_name = 'landing_page' AND dedupe_key != ''
GROUP BY dedupe_key
