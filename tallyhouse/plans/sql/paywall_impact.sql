WITH caps(feature, prefix, cap, period) AS (VALUES
    ('details', '/api/tracking/resources-modal-open', 10, 'day'),
    ('unlock', '/api/user-unlocks/unlock', 3, 'month'),
    ('price_search', '/api/domains/search', 20, 'day'),
    ('csv_export', '/api/domains/download-csv', 0, 'day'),
    ('web_scan', '/api/google-search/', 10, 'day')
), periods AS (
    SELECT feature, email, count(*) AS n
    FROM {{recent_free_requests}} JOIN caps ON starts_with(url, prefix)
    GROUP BY feature, email, date_trunc(period, date)
)
SELECT feature, cap, period, count(DISTINCT email) AS users,
       count(DISTINCT email) FILTER (n > cap) AS affected_users,
       coalesce(sum(n - cap) FILTER (n > cap), 0)::BIGINT AS blocked_requests
FROM caps LEFT JOIN periods USING (feature)
GROUP BY ALL
