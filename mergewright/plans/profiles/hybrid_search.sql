WITH pool AS ${available_executives}, usable AS MATERIALIZED (
    SELECT * FROM ${usable_vectors} SEMI JOIN pool USING (id)
), typical AS (
    SELECT list(mean ORDER BY place) AS vector
    FROM (SELECT place, avg(vector[place]) AS mean FROM usable, range(1, 33) t (place) WHERE chair = 'CFO' GROUP BY place)
    HAVING bool_or(mean != 0)
), nearest AS (
    SELECT id, round(list_cosine_similarity(u.vector, t.vector), 12) AS similarity
    FROM usable u, typical t
    ORDER BY similarity DESC, id
    LIMIT 100
), flagged AS (
    SELECT id AS exec_id, similarity,
           similarity IS NOT NULL AS by_vector,
           id IN (SELECT id FROM ${search_industries}) AS by_industry,
           coalesce(list_bool_or([title ILIKE '%financeiro%' FOR title IN all_job_titles]), false) AS by_title,
           id IN (SELECT exec_id FROM ${text_search} WHERE query_text = 'reestruturação de dívida') AS by_text
    FROM pool LEFT JOIN nearest USING (id)
)
SELECT * EXCLUDE (similarity),
       (by_vector::INTEGER + by_industry::INTEGER + 1.5 * by_title::INTEGER + 1.5 * by_text::INTEGER)::DOUBLE
       + greatest(similarity, 0) AS score,
       row_number() OVER (ORDER BY score DESC, exec_id) AS "position"
FROM flagged
WHERE by_vector OR by_industry OR by_title OR by_text
