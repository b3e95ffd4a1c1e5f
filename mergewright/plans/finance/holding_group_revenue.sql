WITH RECURSIVE below_top AS (
    SELECT child.id, child.id AS top_id, 0 AS depth
    FROM parties child ANTI JOIN parties parent ON parent.id = child.parent_id
    UNION ALL
    SELECT p.id, top_id, depth + 1 FROM below_top b JOIN parties p ON p.parent_id = b.id
), own AS (
    SELECT p.id, coalesce(sum(amount), 0)::DECIMAL(25, 2) AS own_revenue
    FROM parties p LEFT JOIN ${valid_invoices} ON customer_uuid = party_uuid
    GROUP BY p.id
)
SELECT id, top_id, depth, own_revenue,
       CASE WHEN top_id IS NOT NULL THEN sum(own_revenue) OVER (PARTITION BY top_id) END::DECIMAL(25, 2) AS group_revenue
FROM own LEFT JOIN below_top USING (id)
