WITH logs AS {{recent_requests}}, used AS (
    SELECT feature, plan, count(*) AS requests, count(DISTINCT email) AS users
    FROM logs JOIN {{features}} ON starts_with(url, '/api/' || prefix)
    GROUP BY ALL
), plans AS (
    SELECT plan, count(DISTINCT email) AS actives FROM logs GROUP BY plan
)
SELECT used.*, requests / nullif(users, 0) AS requests_per_user,
       100 * users / nullif(actives, 0) AS adoption_pct,
       CASE WHEN adoption_pct > 50 THEN 'high' WHEN adoption_pct < 20 THEN 'low'
            WHEN adoption_pct IS NOT NULL THEN 'medium' END AS band
FROM used JOIN plans ON used.plan IS NOT DISTINCT FROM plans.plan
