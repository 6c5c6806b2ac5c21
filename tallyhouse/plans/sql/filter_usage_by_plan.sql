SELECT plan, filter_key, count(*) FILTER (list_contains(used, filter_key)) AS requests,
       (sum(requests) OVER (PARTITION BY filter_key))::BIGINT AS all_plan_requests,
       count(*) AS plan_requests, count(DISTINCT email) AS plan_users
FROM (
    SELECT *, unnest((SELECT list(filter_key) FROM {{filter_keys}})) AS filter_key
    FROM {{list_requests}}
)
GROUP BY plan, filter_key
