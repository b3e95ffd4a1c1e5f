SELECT id, name, resume_experience, is_deleted, quality_score, all_job_titles, created_at
FROM executives
