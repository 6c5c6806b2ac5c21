SELECT date_trunc('week', date)::DATE AS week_start, count(DISTINCT email) AS users,
       avg(users) OVER () AS mean_users,
       row_number() OVER (ORDER BY users DESC, week_start) = 1 AS is_peak
FROM activity_logs
GROUP BY week_start
