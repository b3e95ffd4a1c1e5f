SELECT e.id, e.name, e.status, e.updated_at,
       w.exec_id IS NOT NULL AS "matched",
       if("matched", w.enrichment_status, e.enrichment_status) AS enrichment_status,
       if("matched", w.is_deleted, e.is_deleted) AS is_deleted,
       if("matched", w.quality_score, e.quality_score) AS quality_score,
       if("matched", w.all_job_titles, e.all_job_titles) AS all_job_titles,
       if("matched", w.enrichment_meta, e.enrichment_meta) AS enrichment_meta,
       if("matched", w.vectorization_status, 'pending') AS vectorization_status,
       CASE WHEN w.source_table = 'active' THEN w.attractiveness_score END AS attractiveness_score,
       w.resume_combined
FROM executives e
LEFT JOIN ${winning_profiles} w ON w.exec_id = e.id
