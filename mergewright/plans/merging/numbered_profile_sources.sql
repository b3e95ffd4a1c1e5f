-- The source profiles, with the number that each id names.
SELECT *, CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS exec_id
FROM profile_sources
