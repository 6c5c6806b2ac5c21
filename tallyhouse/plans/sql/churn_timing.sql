SELECT plan,
       CASE WHEN lifetime > 180 THEN '181+' WHEN lifetime > 90 THEN '91-180'
            WHEN lifetime > 60 THEN '61-90' WHEN lifetime > 30 THEN '31-60'
            ELSE '0-30' END AS bucket,
       count(*) AS churned, 100 * churned / sum(churned) OVER (PARTITION BY plan) AS pct
FROM {{dated_subscriptions}}
WHERE churned_at IS NOT NULL
GROUP BY plan, bucket
