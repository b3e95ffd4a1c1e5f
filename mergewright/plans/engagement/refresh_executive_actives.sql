SELECT strftime(activity_date, '%Y-%-m') AS "month",
       (((200 * sum(active_executives) + count(*)) // (2 * count(*)))::BIGINT * 0.01)::DECIMAL(18, 2) AS avg_active_users
FROM ${daily_actives}
GROUP BY ALL
