SELECT email, plan AS subscription, count(DISTINCT p.id) AS projects, count(c.id) AS prospects,
       count(*) FILTER (c.status = 'done') AS done, count(DISTINCT o.id) AS completed_orders,
       count(DISTINCT c.id) AS true_prospects,
       count(DISTINCT c.id) FILTER (c.status = 'done') AS true_done
FROM {{users}} u
JOIN {{projects}} p ON p.user_id = u.id
LEFT JOIN {{prospects}} c ON c.project_id = p.id
LEFT JOIN {{completed_orders}} o ON o.project_id = p.id
LEFT JOIN {{subscriptions}} s ON s.user_id = u.id AND is_active
GROUP BY ALL
ORDER BY prospects DESC, email NULLS LAST, subscription NULLS LAST
LIMIT 10
