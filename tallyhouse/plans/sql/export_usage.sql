WITH logs AS {{recent_requests}}, reported AS (
    SELECT 'by_format' AS report, NULL AS feature, * FROM logs
    WHERE regexp_matches(url, 'download-csv|google-sheet')
    UNION ALL
    SELECT 'by_feature',
           CASE WHEN contains(url, '/domains/') THEN 'catalogue'
                WHEN contains(url, '/google-search/') THEN 'web_scan'
                WHEN contains(url, '/project-prospects/') THEN 'projects' ELSE 'other' END, *
    FROM logs
    WHERE regexp_matches(url, 'download|export|google-sheet') AND NOT contains(url, 'import')
)
SELECT report, plan, feature, if(contains(url, 'google-sheet'), 'sheet', 'csv') AS format,
       count(*) AS exports, count(DISTINCT email) AS users
FROM reported
GROUP BY ALL
