-- Each captured session once, with its statement as reports display it.
SELECT DISTINCT *, left(regexp_replace(query_text, '[[:space:]]+', ' ', 'g'), 300) AS "statement"
FROM db_sessions
