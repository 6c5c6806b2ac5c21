SELECT grouping(plan) = 1 AS is_total, plan, count(*) AS subscriptions,
       count(*) FILTER (is_active) AS active, count(churned_at) AS churned,
       floor(0.5 + 1000 * churned / nullif(subscriptions, 0)) / 10 AS churn_pct,
       coalesce(sum(price) FILTER (is_active), 0)::BIGINT AS mrr,
       coalesce(sum(price) FILTER (is_active AND cancelling), 0)::BIGINT AS at_risk
FROM (
    SELECT *, CASE plan WHEN 'standard' THEN 29 WHEN 'business' THEN 159 END AS price
    FROM {{subscriptions}}
)
GROUP BY ROLLUP (plan)
