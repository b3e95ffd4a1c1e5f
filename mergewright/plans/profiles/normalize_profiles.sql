SELECT id::VARCHAR AS id,
       [trim(item, ' ') FOR item IN string_split(industries_experience, ',') IF trim(item, ' ') != ''] AS industries,
       [trim(item, ' ') FOR item IN string_split(main_companies, ',') IF trim(item, ' ') != ''] AS companies,
       trim(regexp_replace(resume_experience, '(<[^>]*>|[[:space:]])+', ' ', 'g'), ' ') AS resume_text,
       coalesce(status IN ('active', 'ativo', 'Active', 'ACTIVE'), false) AS is_active
FROM executives
