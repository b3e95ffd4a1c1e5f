-- Two JSON documents are the same value if they have the same content at the same paths.
WITH documents AS (
    SELECT enrichment_meta AS spelling FROM executives UNION SELECT enrichment_meta FROM profile_sources
), json_values AS (
    SELECT spelling,
           list_sort(list(node.fullkey || ' ' || CASE
               WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN node.value::DOUBLE::VARCHAR
               WHEN node.type IN ('OBJECT', 'ARRAY', 'NULL') THEN node.type
               ELSE node.value::VARCHAR END)) AS content
    FROM documents, json_tree(CASE WHEN json_valid(spelling) THEN spelling END) node
    GROUP BY spelling
)
SELECT e.id,
       list_filter([
           CASE WHEN e.all_job_titles IS DISTINCT FROM w.all_job_titles THEN 'all_job_titles' END,
           CASE WHEN coalesce(kept.content != wanted.content, e.enrichment_meta IS DISTINCT FROM w.enrichment_meta)
                THEN 'enrichment_meta' END,
           CASE WHEN e.enrichment_status IS DISTINCT FROM w.enrichment_status THEN 'enrichment_status' END,
           CASE WHEN e.is_deleted IS DISTINCT FROM w.is_deleted THEN 'is_deleted' END,
           CASE WHEN e.quality_score IS DISTINCT FROM w.quality_score THEN 'quality_score' END
       ], lambda found: found IS NOT NULL) AS differing,
       if(len(differing) = 0, 'OK', 'DIVERGE') AS status
FROM executives e
JOIN ${winning_profiles} w ON w.exec_id = e.id
LEFT JOIN json_values kept ON kept.spelling = e.enrichment_meta
LEFT JOIN json_values wanted ON wanted.spelling = w.enrichment_meta
