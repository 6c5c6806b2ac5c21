SELECT plan, count(*) AS requests, count(DISTINCT email) AS users
FROM {{recent_requests}}
WHERE contains(url, '/api/domains/')
GROUP BY plan
