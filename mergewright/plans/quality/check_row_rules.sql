WITH counts (rule_name, table_name, checked, violations) AS (
    SELECT 'name_present', 'executives', count(*), count(*) FILTER (name IS NULL) FROM executives
    UNION ALL
    SELECT 'status_allowed', 'executives', count(*),
           count(*) FILTER (status NOT IN ('active', 'pending', 'waiting_approval', 'inactive', 'rejected'))
    FROM executives
    UNION ALL
    SELECT 'vector_size', 'executives', count(*), count(*) FILTER (len(embedding) != 32) FROM executives
    UNION ALL
    SELECT 'time_order', 'executives', count(*), count(*) FILTER (updated_at < created_at) FROM executives
    UNION ALL
    SELECT 'score_range', 'profile_sources', count(*), count(*) FILTER (quality_score < 0 OR quality_score > 100)
    FROM profile_sources
    UNION ALL
    SELECT 'status_length', 'profile_sources', count(*), count(*) FILTER (length(enrichment_status) > 20)
    FROM profile_sources
    UNION ALL
    SELECT 'date_order', 'service_contracts', count(*), count(*) FILTER (end_date < start_date)
    FROM service_contracts
    UNION ALL
    SELECT 'issued_has_date', 'invoices', count(*), count(*) FILTER (status = 'EMITIDA' AND issue_date IS NULL)
    FROM invoices
)
SELECT *, if(violations = 0, 'OK', 'ERROR') AS status FROM counts
