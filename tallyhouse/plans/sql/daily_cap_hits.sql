SELECT date, email, count(*) AS unlocks
FROM activity_logs
WHERE subscription_type = 'free' AND contains(url, '/user-unlocks/unlock')
GROUP BY ALL
HAVING count(*) >= 3
