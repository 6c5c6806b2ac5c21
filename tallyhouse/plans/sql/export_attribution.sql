SELECT CASE WHEN contains(earlier, '/api/domains/search') THEN 'search'
            WHEN contains(earlier, '/api/domains/list') THEN 'list'
            ELSE 'other' END AS export_source,
       count(*) AS exports
FROM (
    SELECT lag(url) OVER (PARTITION BY email, date ORDER BY timestamp, id) AS earlier
    FROM activity_logs
    WHERE subscription_type = 'free'
    QUALIFY regexp_matches(url, '/domains/(download-csv|google-sheet)')
)
GROUP BY ALL
