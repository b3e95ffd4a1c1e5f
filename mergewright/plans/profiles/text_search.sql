WITH queries AS (
    SELECT query_text, [word FOR word IN string_split(lower(query_text), ' ') IF word != 'de'] AS wanted
    FROM (VALUES ('reestruturação de dívida'), ('gestão de equipes'), ('Diretor Financeiro auditoria')) t (query_text)
), occurrences AS (
    SELECT id AS exec_id, unnest(regexp_split_to_array(lower(concat_ws(' ',
        regexp_replace(resume_experience, '<[^>]*>', ' ', 'g'), job_title,
        regexp_replace(important_cases, '<[^>]*>', ' ', 'g'))), '[^\pL\pM\p{Nd}]')) AS word
    FROM executives
)
SELECT query_text, exec_id, count(*)::INTEGER AS hits
FROM (SELECT *, unnest(wanted) AS word FROM queries) JOIN occurrences USING (word)
GROUP BY query_text, wanted, exec_id
HAVING count(DISTINCT word) = len(wanted)
