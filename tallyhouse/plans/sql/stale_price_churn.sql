WITH prices AS (
    SELECT domain, observed_at, max(value) AS price
    FROM domain_history
    WHERE metric = 'price' AND NOT isnan(value)
    GROUP BY ALL
), views AS (
    SELECT user_id, timestamp AS seen_at, later.price > earlier.price AS is_stale
    FROM (SELECT DISTINCT id, user_id, domain, timestamp FROM modal_opens) o
    ASOF JOIN prices earlier ON earlier.domain = o.domain AND earlier.observed_at <= o.timestamp
    ASOF JOIN prices later ON later.domain = o.domain AND later.observed_at > o.timestamp
), per_subscription AS (
    SELECT plan, if(is_active, 'active', 'churned') AS outcome, count(is_stale) AS seen,
           count(*) FILTER (is_stale) AS stale
    FROM {{dated_subscriptions}} s
    LEFT JOIN views v ON v.user_id = s.user_id AND seen_at >= started_at
                         AND (is_active OR seen_at < churned_at)
    WHERE is_active OR churned_at IS NOT NULL
    GROUP BY id, plan, outcome
)
SELECT plan, outcome, count(*) AS subscriptions, count(*) FILTER (stale > 0) AS exposed,
       sum(seen)::BIGINT AS views, sum(stale)::BIGINT AS stale_views,
       100 * sum(stale) / nullif(sum(seen), 0) AS stale_pct
FROM per_subscription
GROUP BY plan, outcome
