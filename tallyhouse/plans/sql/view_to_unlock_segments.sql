WITH unlocks AS (
    SELECT email, count(*) AS n FROM {{recent_free_requests}}
    WHERE contains(url, '/user-unlocks/unlock') GROUP BY email
), opens AS (
    SELECT email, count(*) AS seen FROM modal_opens WHERE date >= DATE '2025-03-18' GROUP BY email
)
SELECT CASE WHEN seen < 5 * n THEN 'low' WHEN seen < 10 * n THEN 'moderate'
            WHEN seen < 20 * n THEN 'frustrated' ELSE 'very_frustrated' END AS segment,
       count(*) AS users, avg(seen) AS mean_views
FROM unlocks JOIN opens USING (email)
WHERE seen >= n
GROUP BY ALL
