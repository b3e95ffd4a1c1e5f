SELECT id, item_id AS exec_id, new_status AS status, created_at AS valid_from,
       lead(created_at) OVER in_order AS valid_to,
       row_number() OVER in_order > 1 AND lag(new_status) OVER in_order IS DISTINCT FROM old_status AS chain_broken
FROM ${status_transitions}
WHERE created_at IS NOT NULL AND (old_status IS NOT NULL OR new_status IS NOT NULL)
WINDOW in_order AS (PARTITION BY item_id ORDER BY created_at, id)
