WITH listed AS (
    SELECT * FROM {{list_requests}} WHERE starts_with(url, '/api/domains/list?')
), shares AS (
    SELECT filter_key, count(url) AS requests, count(DISTINCT email) AS users,
           coalesce(floor(0.5 + 1000 * requests
                          / (SELECT nullif(count(*), 0) FROM listed)), 0) AS r,
           coalesce(floor(0.5 + 1000 * users
                          / (SELECT nullif(count(DISTINCT email), 0) FROM listed)), 0) AS u
    FROM {{filter_keys}} LEFT JOIN listed ON list_contains(used, filter_key)
    GROUP BY filter_key
)
SELECT filter_key, requests, users, r / 10 AS request_pct, u / 10 AS user_pct,
       (6 * u + 4 * r) / 100 AS score,
       CASE WHEN score < 1 THEN 'REMOVE' WHEN score < 3 THEN 'HIDE' WHEN score < 10 THEN 'SECONDARY'
            WHEN score < 20 THEN 'KEEP' ELSE 'MUST HAVE' END AS tier
FROM shares
