SELECT email, row_number() OVER (ORDER BY total DESC, email)::INT AS rank, * EXCLUDE (email)
FROM (
    SELECT email,
           count(*) FILTER (contains(url, '/user-unlocks/unlock')) AS unlocks,
           count(*) FILTER (regexp_matches(url, 'download-csv|google-sheet')) AS exports,
           count(*) FILTER (url = '/api/google-search/search') AS web_scans,
           count(*) FILTER (
               regexp_matches(url, '/referring-domains/check|/check-referring-domains')
           ) AS link_scans,
           unlocks + exports + web_scans + link_scans AS total
    FROM {{recent_free_requests}}
    GROUP BY email
)
WHERE total > 0
QUALIFY rank <= 20
