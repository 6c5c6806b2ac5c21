SELECT array_to_string([if(part SIMILAR TO '[0-9a-f]{24}', ':id', part)
                        FOR part IN string_split(string_split(url, '?')[1], '/')], '/') AS endpoint,
       plan, count(*) AS requests, count(DISTINCT email) AS users
FROM {{recent_requests}}
GROUP BY ALL
