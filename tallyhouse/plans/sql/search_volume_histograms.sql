WITH searches AS (
    SELECT * FROM {{recent_requests}} WHERE size IS NOT NULL
), measured AS (
    SELECT 'batch_size' AS histogram, plan, (row_number() OVER ())::VARCHAR AS counted,
           size AS amount, [1, 5, 10, 20, 50, 100, 200] AS edges
    FROM searches
    UNION ALL
    SELECT 'daily_domains', plan, email, sum(size), [10, 50, 100, 200, 500, 1000]
    FROM searches WHERE email IS NOT NULL GROUP BY plan, email, date
    UNION ALL
    SELECT 'active_days', plan, email, count(DISTINCT date), [1, 3, 7, 14, 30]
    FROM searches WHERE email IS NOT NULL GROUP BY plan, email
), buckets AS (
    SELECT histogram, plan, list_min([e FOR e IN edges IF e >= amount]) AS upper_edge,
           count(DISTINCT counted) AS total
    FROM measured
    GROUP BY ALL
)
SELECT *, 100 * total / sum(total) OVER (PARTITION BY histogram, plan) AS pct FROM buckets
