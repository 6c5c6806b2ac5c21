-- Subscriptions with a start that is not after their churn.
SELECT *, churned_at::DATE - started_at::DATE AS lifetime
FROM {{subscriptions}}
WHERE started_at IS NOT NULL AND (churned_at IS NULL OR churned_at >= started_at)
