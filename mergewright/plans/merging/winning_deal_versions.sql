-- The one active version that counts for each deal.
SELECT *, count(*) OVER (PARTITION BY deal_id) AS active_rows
FROM deal_versions
WHERE is_active
QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY version DESC NULLS LAST, id DESC) = 1
