WITH padded_words AS (
    SELECT id, '  ' || unnest(regexp_extract_all(lower(strip_accents(name)), '[\pL\p{Nd}]+')) || ' ' AS padded
    FROM executives
), trigrams AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size
    FROM (SELECT DISTINCT id, substr(padded, unnest(range(1, length(padded) - 1)), 3) AS trigram FROM padded_words)
)
SELECT a.id AS left_id, b.id AS right_id, count(*) / (a.size + b.size - count(*)) AS similarity
FROM trigrams a JOIN trigrams b ON a.trigram = b.trigram AND a.id < b.id
GROUP BY a.id, b.id, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
