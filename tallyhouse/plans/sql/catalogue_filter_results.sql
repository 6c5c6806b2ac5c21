WITH names(name, metric) AS (VALUES
    ('Price', 'price'), ('Dr', 'dr'), ('As', 'authority'),
    ('TotalOrganicTraffic', 'organic_traffic'), ('RefDomains', 'ref_domains')
), asked AS MATERIALIZED (
    SELECT row_number() OVER () AS request, email, TRY_CAST(query_params AS JSON) AS params
    FROM {{recent_requests}}
    WHERE starts_with(url, '/api/domains/list?') AND length(query_params) > 10
), bounds AS (
    SELECT DISTINCT request, email, key, metric, TRY_CAST(params ->> key AS BIGINT) AS bound
    FROM (SELECT *, unnest(json_keys(params)) AS key FROM asked)
    JOIN names ON key[4:] = name
    WHERE key[:3] IN ('min', 'max') AND (params ->> key) SIMILAR TO '[0-9]{1,15}'
), settings AS (
    SELECT request, email, string_agg(key || '=' || bound, '&' ORDER BY key) AS setting
    FROM bounds
    GROUP BY request, email
), catalogue AS (
    SELECT DISTINCT ON (domain, metric) domain, metric, value
    FROM domain_history
    WHERE NOT isnan(value)
    ORDER BY domain, metric, observed_at DESC, value DESC
), found AS (
    SELECT setting, domain
    FROM (SELECT DISTINCT setting, key, metric, bound FROM settings JOIN bounds USING (request))
    JOIN catalogue USING (metric)
    WHERE if(key[:3] = 'min', value >= bound, value <= bound)
    GROUP BY setting, domain
    HAVING count(*) = len(string_split(setting, '&'))
)
SELECT setting, count(*) AS requests, count(DISTINCT email) AS users,
       (SELECT count(*) FROM found WHERE found.setting = settings.setting) AS domains
FROM settings
GROUP BY setting
