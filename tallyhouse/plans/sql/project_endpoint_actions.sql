WITH rules(priority, pattern, action) AS (VALUES
    (1, '*/project-prospects*', 'Manage prospects'),
    (2, '*/projects/*/status*', 'Update status config'),
    (3, '*/projects/*/participants*', 'Manage participants'),
    (4, '*/project-competitor*', 'Competitor analysis'),
    (5, '/api/projects', 'List projects'),
    (6, '/api/projects[?]*', 'List projects'),
    (7, '/api/projects/*', 'View/edit project'),
    (8, '*project*', 'Other')
), actions AS (
    SELECT url, arg_min(action, priority) AS action
    FROM (SELECT DISTINCT url FROM activity_logs) JOIN rules ON url GLOB pattern
    GROUP BY url
)
SELECT action, count(*) AS requests, count(DISTINCT email) AS users
FROM activity_logs JOIN actions USING (url)
WHERE date >= DATE '2025-06-09'
GROUP BY action
