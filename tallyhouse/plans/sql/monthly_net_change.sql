SELECT date_trunc('month', moment)::DATE AS month, plan, count(*) FILTER (step = 1) AS started,
       count(*) FILTER (step = -1) AS churned, sum(step)::BIGINT AS net
FROM (
    SELECT plan, unnest([started_at, churned_at]) AS moment, unnest([1, -1]) AS step
    FROM {{dated_subscriptions}}
)
WHERE moment IS NOT NULL
GROUP BY ALL
