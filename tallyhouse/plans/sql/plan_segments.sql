WITH logs AS {{recent_requests}}
SELECT plan, count(DISTINCT email) AS users, count(*) AS requests,
       requests / nullif(users, 0) AS requests_per_user,
       100 * users / nullif(sum(users) OVER (), 0) AS user_pct,
       (SELECT count(DISTINCT email) FROM logs) AS active_users,
       (SELECT count(*) FROM app_documents WHERE collection = 'users') AS accounts
FROM logs
GROUP BY plan
