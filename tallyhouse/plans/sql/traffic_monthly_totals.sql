SELECT site, date_trunc('month', date)::DATE AS month, count(*) AS days,
       sum(sessions)::BIGINT AS sessions, sum(pageviews)::BIGINT AS pageviews
FROM {{traffic_daily_sync}}
WHERE date >= DATE '2025-03-01'
GROUP BY ALL
