WITH cells AS (
    SELECT id, source_table,
           unnest(['enrichment_status', 'is_deleted', 'quality_score', 'all_job_titles',
                   'vectorization_status', 'resume_combined']) AS column_name,
           unnest([enrichment_status, is_deleted::VARCHAR, quality_score::VARCHAR,
                   to_json(all_job_titles)::VARCHAR, vectorization_status, resume_combined]) AS content
    FROM profile_sources
)
SELECT id, column_name,
       CASE WHEN a.content IS NULL THEN 'active_null'
            WHEN b.content IS NULL THEN 'all_null'
            ELSE 'different' END AS "conflict"
FROM cells a JOIN cells b USING (id, column_name)
WHERE a.source_table = 'active' AND b.source_table = 'all' AND a.content IS DISTINCT FROM b.content
