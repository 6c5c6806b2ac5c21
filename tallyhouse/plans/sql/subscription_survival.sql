WITH aged AS (
    SELECT plan, coalesce(churned_at::DATE <= DATE '2025-06-16', false) AS has_churned,
           if(has_churned, churned_at::DATE, DATE '2025-06-16') - started_at::DATE AS age
    FROM {{dated_subscriptions}}
    WHERE started_at::DATE <= DATE '2025-06-16'
), counted AS (
    SELECT plan, age::INT AS age_days,
           (SELECT count(*) FROM aged o WHERE o.plan IS NOT DISTINCT FROM a.plan AND o.age >= a.age)
               AS at_risk,
           count(*) FILTER (has_churned) AS churned, count(*) FILTER (NOT has_churned) AS running
    FROM aged a
    GROUP BY plan, age
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY plan ORDER BY age_days) AS survival
FROM counted
