SELECT s.id, s.source_table, s.exec_id,
       CASE WHEN s.source_table NOT IN ('active', 'all') THEN 'unknown_source'
            WHEN NOT regexp_full_match(s.id, '[0-9]+') THEN 'malformed_key'
            WHEN s.exec_id IS NULL THEN 'overflow'
            WHEN e.id IS NULL THEN 'no_match'
            WHEN w.id IS NULL THEN 'outranked' END AS reason
FROM ${numbered_profile_sources} s
LEFT JOIN executives e ON e.id = s.exec_id
LEFT JOIN ${winning_profiles} w ON w.id = s.id AND w.source_table = s.source_table
WHERE reason IS NOT NULL
