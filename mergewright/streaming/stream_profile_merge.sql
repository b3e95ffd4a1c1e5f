SELECT m.id, w.source_table AS won_by, m.enrichment_status, m.is_deleted, m.quality_score, m.all_job_titles
FROM ${merge_profiles} m
LEFT JOIN ${winning_profiles} w ON w.exec_id = m.id
