WITH filters(filter_name, keys) AS (
    SELECT * FROM {{filter_groups}} UNION ALL VALUES ('all', [])
), requests AS (
    SELECT *, plan IS NOT DISTINCT FROM 'free' AS is_free
    FROM {{list_requests}}
    WHERE starts_with(url, '/api/domains/list?')
), counted AS (
    SELECT filter_name, count(*) FILTER (is_free) AS free_requests,
           count(DISTINCT email) FILTER (is_free) AS free_users,
           count(*) FILTER (NOT is_free) AS paid_requests,
           count(DISTINCT email) FILTER (NOT is_free) AS paid_users
    FROM filters LEFT JOIN requests ON filter_name = 'all' OR list_has_any(used, keys)
    GROUP BY filter_name
)
SELECT filter_name, free_requests, free_users,
       floor(0.5 + 100 * free_users / nullif(max(free_users) OVER (), 0))::INT AS free_pct,
       paid_requests, paid_users,
       floor(0.5 + 100 * paid_users / nullif(max(paid_users) OVER (), 0))::INT AS paid_pct,
       paid_pct - free_pct AS gap, free_users + paid_users AS total_users
FROM counted
