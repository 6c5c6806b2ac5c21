SELECT l.email, plan AS subscription, count(*) AS project_actions,
       count(DISTINCT date) AS active_days
FROM activity_logs l
LEFT JOIN {{users}} u USING (email)
LEFT JOIN {{subscriptions}} s ON s.user_id = u.id AND is_active
WHERE date >= DATE '2025-06-09' AND contains(url, 'project')
  AND split_part(url, '?', 1) <> '/api/projects'
GROUP BY ALL
ORDER BY project_actions DESC, l.email NULLS LAST, subscription NULLS LAST
LIMIT 10
