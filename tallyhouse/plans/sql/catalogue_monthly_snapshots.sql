WITH observations AS (
    SELECT domain, metric, observed_at, date_trunc('month', observed_at)::DATE AS observed,
           max(value) AS value
    FROM domain_history
    WHERE metric IN ('price', 'dr', 'authority', 'organic_traffic', 'ref_domains')
      AND NOT isnan(value)
    GROUP BY ALL
), months AS (
    SELECT unnest(generate_series(min(observed), max(observed), INTERVAL 1 MONTH))::DATE AS month
    FROM observations
)
SELECT domain, month,
       arg_max(value, observed_at) FILTER (metric = 'price') AS price,
       arg_max(value, observed_at) FILTER (metric = 'dr') AS dr,
       arg_max(value, observed_at) FILTER (metric = 'authority') AS authority,
       arg_max(value, observed_at) FILTER (metric = 'organic_traffic') AS organic_traffic,
       arg_max(value, observed_at) FILTER (metric = 'ref_domains') AS ref_domains,
       max(observed_at) FILTER (metric = 'price') AS price_observed_at,
       min(value) FILTER (metric = 'price' AND observed = month) AS min_price,
       max(value) FILTER (metric = 'price' AND observed = month) AS max_price,
       min(value) FILTER (metric = 'organic_traffic' AND observed = month) AS min_organic_traffic,
       min(observed_at) AS first_seen
FROM observations JOIN months ON observed <= month
GROUP BY domain, month
