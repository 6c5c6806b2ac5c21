SELECT plan, count(lifetime) AS churned, avg(lifetime) AS mean_lifetime,
       median(lifetime) AS median_lifetime,
       CASE plan WHEN 'standard' THEN 29 WHEN 'business' THEN 159 END * mean_lifetime / 30 AS ltv,
       count(tenure) AS active, avg(tenure) AS mean_tenure, median(tenure) AS median_tenure
FROM (
    SELECT *, CASE WHEN is_active THEN DATE '2025-06-16' - started_at::DATE END AS tenure
    FROM {{dated_subscriptions}}
)
GROUP BY plan
