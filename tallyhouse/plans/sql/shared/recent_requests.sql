-- The last 90 days of the activity log. Only price searches have a size.
SELECT *, subscription_type AS plan,
       CASE WHEN contains(url, '/api/domains/search')
            THEN len(string_split(request_body, 'name')) - 1 END AS size
FROM activity_logs
WHERE date >= DATE '2025-03-18'
