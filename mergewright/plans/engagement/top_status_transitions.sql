SELECT (row_number() OVER (ORDER BY count(*) DESC, old_status NULLS LAST, new_status NULLS LAST))::INTEGER AS "position",
       old_status, new_status, count(*) AS transitions
FROM ${status_transitions}
GROUP BY old_status, new_status
QUALIFY "position" <= 12
