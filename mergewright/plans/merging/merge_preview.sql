WITH cells (table_name, column_name, old_value, new_value) AS (
    SELECT 'executives',
           unnest(['enrichment_status', 'is_deleted', 'quality_score', 'all_job_titles', 'enrichment_meta',
                   'vectorization_status', 'attractiveness_score', 'resume_combined']),
           unnest([list(e.enrichment_status), list(e.is_deleted::VARCHAR), list(e.quality_score::VARCHAR),
                   list(to_json(e.all_job_titles)::VARCHAR), list(e.enrichment_meta), list('pending'),
                   list(NULL::VARCHAR), list(NULL::VARCHAR)]),
           unnest([list(m.enrichment_status), list(m.is_deleted::VARCHAR), list(m.quality_score::VARCHAR),
                   list(to_json(m.all_job_titles)::VARCHAR), list(m.enrichment_meta), list(vectorization_status),
                   list(attractiveness_score::VARCHAR), list(resume_combined)])
    FROM executives e JOIN ${merge_profiles} m USING (id)
    WHERE "matched"
    UNION ALL
    SELECT 'deals',
           unnest(['notes', 'files', 'origin', 'utm_source']),
           unnest([list(d.notes), list('[]'), list(NULL::VARCHAR), list(NULL::VARCHAR)]),
           unnest([list(m.notes), list(files), list(origin), list(utm_source)])
    FROM deals d JOIN ${merge_deals} m USING (id)
    WHERE "matched"
), paired AS (
    SELECT *, list_zip(old_value, new_value) AS pairs FROM cells
)
SELECT table_name, column_name, len(pairs) AS matched_rows,
       len([pair FOR pair IN pairs IF pair[1] IS NULL AND pair[2] IS NOT NULL]) AS filled,
       len([pair FOR pair IN pairs IF pair[1] != pair[2]]) AS replaced,
       len([pair FOR pair IN pairs IF pair[1] IS NOT NULL AND pair[2] IS NULL]) AS blanked
FROM paired
