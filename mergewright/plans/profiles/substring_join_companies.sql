WITH terms AS (
    SELECT trim(lower(org_name), ' ') AS term, count(*) AS deal_count FROM deals WHERE term != '' GROUP BY ALL
), employers AS (
    SELECT id AS exec_id, unnest(string_split(lower(main_companies), ',')) AS employer FROM executives
)
SELECT DISTINCT term, exec_id, deal_count FROM terms JOIN employers ON contains(employer, term)
