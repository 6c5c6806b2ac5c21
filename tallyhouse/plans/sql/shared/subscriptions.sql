SELECT *, CASE WHEN NOT is_active THEN coalesce(ended_at, canceled_at) END AS churned_at
FROM (
    SELECT id, nullif(doc ->> 'userId', '') AS user_id, doc ->> 'type' AS plan,
           doc ->> 'stripeStatus' AS stripe_status,
           stripe_status IS NOT DISTINCT FROM 'active' AS is_active,
           (doc ->> 'cancelAtPeriodEnd') = 'true' AS cancelling,
           epoch_ms(1000 * nullif(TRY_CAST(doc ->> 'startDate' AS BIGINT), 0)) AS started_at,
           epoch_ms(1000 * nullif(TRY_CAST(doc ->> 'canceledAt' AS BIGINT), 0)) AS canceled_at,
           epoch_ms(1000 * nullif(TRY_CAST(doc ->> 'endedAt' AS BIGINT), 0)) AS ended_at
    FROM {{parsed_documents}}
    WHERE collection = 'subscriptions'
)
