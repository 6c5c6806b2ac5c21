-- Recent catalogue list requests with the parameter keys that they use.
SELECT url, plan, email,
       [key FOR key IN json_keys(params)
        IF (params ->> key) IS NOT NULL AND (key <> 'categories' OR (params ->> key) <> '')] AS used
FROM (SELECT *, TRY_CAST(query_params AS JSON) AS params FROM {{recent_requests}})
WHERE contains(url, '/api/domains/list') AND length(query_params) > 10
