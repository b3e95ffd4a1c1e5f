WITH progress AS (
    SELECT e.created_at::DATE AS signed_up_on,
           bool_or(new_status = 'waiting_approval') AS was_submitted,
           bool_or(new_status = 'rejected') AS was_rejected,
           min(t.created_at::DATE) FILTER (new_status = 'active') - signed_up_on AS days_waited
    FROM executives e
    LEFT JOIN ${status_transitions} t ON t.item_id = e.id AND t.created_at::DATE <= DATE '2025-06-15'
    WHERE signed_up_on <= DATE '2025-06-15'
    GROUP BY e.id, signed_up_on
)
SELECT date_trunc('month', signed_up_on)::DATE AS "month", count(*) AS signed_up,
       count(*) FILTER (was_submitted) AS submitted,
       count(days_waited) AS activated,
       count(*) FILTER (was_rejected) AS rejected,
       ((20000 * activated + signed_up) // (2 * signed_up) * 0.0001)::DECIMAL(5, 4) AS activation_rate,
       (sign(sum(days_waited)) * ((20 * abs(sum(days_waited)) + activated) // (2 * activated))::BIGINT
        * 0.1)::DECIMAL(9, 1) AS mean_days_to_activation
FROM progress
GROUP BY "month"
