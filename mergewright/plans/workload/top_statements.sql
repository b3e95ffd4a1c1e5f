SELECT db_id,
       (row_number() OVER (PARTITION BY db_id ORDER BY sum(exec_ms) DESC, role_name NULLS LAST, query_text))::INTEGER
           AS "position",
       role_name, "statement", count(*) AS calls,
       round(sum(exec_ms), 1)::DECIMAL(22, 1) AS total_ms,
       (sign(sum(exec_ms)) * (((abs(sum(exec_ms)) * 1000)::BIGINT + 5 * count(*)) // (10 * count(*))) * 0.01)::DECIMAL(22, 2)
           AS mean_ms,
       coalesce(sum(row_count), 0)::BIGINT AS total_rows
FROM ${distinct_sessions}
WHERE exec_ms IS NOT NULL AND query_text IS NOT NULL
GROUP BY db_id, role_name, query_text, "statement"
QUALIFY "position" <= 20
