-- The whole deals table after the merge.
SELECT d.* EXCLUDE (notes),
       w.id IS NOT NULL AS "matched",
       if("matched", w.notes, d.notes) AS notes,
       if("matched", w.files, '[]') AS files,
       w.origin, w.utm_source
FROM deals d
LEFT JOIN ${winning_deal_versions} w ON w.deal_id = d.crm_id
