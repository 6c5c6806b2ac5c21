WITH upgrades AS (
    SELECT user_id, min(started_at)::DATE AS upgraded_on FROM {{subscriptions}} GROUP BY user_id
), run_up AS (
    SELECT feature, user_id, upgraded_on - date AS days_before
    FROM activity_logs
    JOIN upgrades USING (user_id)
    JOIN {{features}} ON starts_with(url, '/api/' || prefix)
    WHERE days_before BETWEEN 1 AND 30
)
SELECT feature, count(DISTINCT user_id) AS users, count(*) AS requests,
       avg(days_before) AS mean_days_before,
       100 * users / (SELECT count(DISTINCT user_id) FROM run_up) AS user_pct
FROM run_up
GROUP BY feature
