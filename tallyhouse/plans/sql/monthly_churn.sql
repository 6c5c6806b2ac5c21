WITH spans AS {{dated_subscriptions}}, months AS (
    SELECT unnest(generate_series(date_trunc('month', min(started_at)), TIMESTAMP '2025-06-01',
                                  INTERVAL 1 MONTH))::DATE AS month
    FROM spans
), counted AS (
    SELECT month,
           (SELECT count(*) FROM spans
            WHERE started_at < month AND (churned_at IS NULL OR churned_at >= month))
               AS active_at_start,
           (SELECT count(*) FROM spans WHERE date_trunc('month', churned_at) = month) AS churned
    FROM months
)
SELECT *, 100 * churned / nullif(active_at_start, 0) AS churn_pct,
       month = DATE '2025-06-01' AS is_partial,
       avg(churn_pct) FILTER (NOT is_partial) OVER () AS mean_churn_pct
FROM counted
