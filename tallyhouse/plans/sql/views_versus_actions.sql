WITH rules(tool, priority, pattern, action) AS (VALUES
    ('google-search', 1, '*/google-search/config*', 'Load page config'),
    ('google-search', 2, '*/google-search/list*', 'View results list'),
    ('google-search', 3, '/api/google-search/search', 'Actual search (consumes units)'),
    ('google-search', 4, '*', 'View specific result'),
    ('unlock', 1, '*/my-unlocks*', 'View unlock history'),
    ('unlock', 2, '*/unlock', 'Actual unlock'),
    ('unlock', 3, '*', NULL),
    ('referring-domains', 1, '*/referring-domains/list*', 'View results list'),
    ('referring-domains', 2, '*/referring-domains/check*', 'Trigger scan (check/check-info)'),
    ('referring-domains', 3, '*/check-referring-domains*', 'Trigger scan (domains endpoint)'),
    ('referring-domains', 4, '*list*', NULL),
    ('referring-domains', 5, '*check*', NULL),
    ('referring-domains', 6, '*/referring-domains/*', 'View specific result'),
    ('referring-domains', 7, '*', NULL)
), logs AS {{recent_requests}}, actions AS (
    SELECT url, tool, first(action ORDER BY priority) AS action
    FROM (SELECT DISTINCT url FROM logs) JOIN rules ON contains(url, tool) AND url GLOB pattern
    GROUP BY ALL
)
SELECT tool, plan, action, count(*) AS requests, count(DISTINCT email) AS users
FROM logs JOIN actions USING (url)
GROUP BY ALL
