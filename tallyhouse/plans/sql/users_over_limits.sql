SELECT count(DISTINCT email) AS searching_users,
       count(DISTINCT email) FILTER (size > 50) AS over_request_limit,
       count(DISTINCT email) FILTER (that_day > 200) AS over_daily_limit
FROM (
    SELECT email, size, sum(size) OVER (PARTITION BY email, date) AS that_day
    FROM {{recent_free_requests}}
    WHERE size IS NOT NULL
)
