SELECT l.email, l.subscription_type AS plan, s.stripe_status, count(*) AS requests,
       count(DISTINCT l.date) AS active_days
FROM activity_logs l
LEFT JOIN {{users}} u USING (email)
LEFT JOIN {{subscriptions}} s ON s.user_id = u.id
WHERE contains(l.url, '/api/google-search')
GROUP BY ALL
