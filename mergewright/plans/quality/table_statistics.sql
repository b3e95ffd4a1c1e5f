WITH per_column AS (
    UNPIVOT (
        SELECT 'page_views' AS table_name,
               [typeof(min(COLUMNS(*))), count(*)::VARCHAR, count(COLUMNS(*))::VARCHAR,
                count(DISTINCT COLUMNS(*))::VARCHAR, min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR,
                max(length(COLUMNS(*)::VARCHAR))::VARCHAR]
        FROM page_views
        UNION ALL BY NAME
        SELECT 'invoices' AS table_name,
               [typeof(min(COLUMNS(*))), count(*)::VARCHAR, count(COLUMNS(*))::VARCHAR,
                count(DISTINCT COLUMNS(*))::VARCHAR, min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR,
                max(length(COLUMNS(*)::VARCHAR))::VARCHAR]
        FROM invoices
        UNION ALL BY NAME
        SELECT 'ledger_entries' AS table_name,
               [typeof(min(COLUMNS(*))), count(*)::VARCHAR, count(COLUMNS(*))::VARCHAR,
                count(DISTINCT COLUMNS(*))::VARCHAR, min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR,
                max(length(COLUMNS(*)::VARCHAR))::VARCHAR]
        FROM ledger_entries
        UNION ALL BY NAME
        SELECT 'parties' AS table_name,
               [typeof(min(COLUMNS(*))), count(*)::VARCHAR, count(COLUMNS(*))::VARCHAR,
                count(DISTINCT COLUMNS(*))::VARCHAR, min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR,
                max(length(COLUMNS(*)::VARCHAR))::VARCHAR]
        FROM parties
    ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE facts
), described AS (
    SELECT *, regexp_matches(facts[1], 'INT|DECIMAL') AS is_number, facts[1] IN ('DATE', 'TIMESTAMP') AS is_time
    FROM per_column
)
SELECT table_name, column_name,
       facts[2]::BIGINT AS row_count,
       row_count - facts[3]::BIGINT AS null_count,
       facts[4]::BIGINT AS distinct_count,
       CASE WHEN is_number THEN facts[5]::DECIMAL(22, 2) END AS min_number,
       CASE WHEN is_number THEN facts[6]::DECIMAL(22, 2) END AS max_number,
       CASE WHEN is_time THEN facts[5]::TIMESTAMP END AS min_time,
       CASE WHEN is_time THEN facts[6]::TIMESTAMP END AS max_time,
       CASE WHEN facts[1] = 'VARCHAR' THEN facts[7]::INTEGER END AS max_length
FROM described
