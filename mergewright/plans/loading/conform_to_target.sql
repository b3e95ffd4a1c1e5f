SELECT id, deal_id, person_role, utm_source, 'automation' AS written_by, version::BIGINT AS version,
       is_active, false AS reviewed, NULL::VARCHAR AS review_note, created_at
FROM deal_versions
