WITH target_tables AS (
    SELECT * FROM db_catalog WHERE area = 'target' AND object_kind = 'table'
), links (item, found) AS (
    SELECT 'deal_versions.exec_id',
           regexp_full_match(exec_id, '[0-9]+') AND TRY_CAST(exec_id AS BIGINT) IN (SELECT id FROM executives)
    FROM deal_versions WHERE exec_id IS NOT NULL
    UNION ALL
    SELECT 'page_views.exec_id', exec_id IN (SELECT id FROM executives) FROM page_views WHERE exec_id IS NOT NULL
    UNION ALL
    SELECT 'profile_sources.id', exec_id IN (SELECT id FROM executives) FROM ${numbered_profile_sources}
    UNION ALL
    SELECT 'deal_versions.deal_id', deal_id IN (SELECT crm_id FROM deals) FROM deal_versions
    UNION ALL
    SELECT 'page_views.company_id', company_id IN (SELECT id FROM parties)
    FROM page_views WHERE company_id IS NOT NULL
), counts (item, check_class, checked, bad, status_if_bad) AS (
    SELECT 'counters', 'HARD', count(counter_value), count(*) FILTER (counter_value < coalesce(max_key, 0)), 'ERROR'
    FROM target_tables
    UNION ALL
    SELECT 'primary_keys', 'INFO', count(*), count(*) FILTER (has_key IS NOT TRUE), 'WARN'
    FROM (SELECT bool_or(is_key) AS has_key FROM target_tables GROUP BY db_id, object_name)
    UNION ALL
    SELECT item, 'AUDIT', count(*), count(*) FILTER (found IS NOT TRUE), 'INFO' FROM links GROUP BY item
)
SELECT item, check_class, checked, bad,
       ((2000 * bad + checked) // nullif(2 * checked, 0) * 0.1)::DECIMAL(4, 1) AS bad_percent,
       if(bad > 0, status_if_bad, 'OK') AS status,
       (row_number() OVER (ORDER BY check_class = 'HARD' DESC, item))::INTEGER AS "position",
       NOT bool_or(status = 'ERROR') OVER () AS passed
FROM counts
