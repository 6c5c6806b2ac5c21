WITH targets(collection, table_name, has) AS (VALUES
    ('users', 'users', ['companyId', 'email', 'balance']),
    ('subscriptions', 'subscriptions', ['userId', 'companyId', 'amount', 'billing']),
    ('stripePayments', 'payments', ['userId', 'companyId', 'email', 'amount']),
    ('companies', 'companies', []),
    ('orders', 'purchase_orders', ['userId', 'companyId', 'order']),
    ('userUnlocks', 'user_unlocks', ['userId', 'companyId', 'domain']),
    ('internalPayments', 'unit_payments', ['userId', 'companyId', 'amount']),
    ('projects', 'projects', ['userId', 'companyId', 'domain']),
    ('projectProspects', 'prospects', ['projectId', 'userId', 'companyId', 'domain']),
    ('projectCompletedOrders', 'completed_orders', ['projectId', 'userId', 'domain'])
)
SELECT table_name, id,
       CASE WHEN 'userId' IN has THEN nullif(doc ->> 'userId', '') END AS user_id,
       CASE WHEN 'companyId' IN has THEN nullif(doc ->> 'companyId', '') END AS company_id,
       CASE WHEN 'projectId' IN has THEN nullif(doc ->> 'projectId', '') END AS project_id,
       CASE WHEN 'email' IN has THEN doc ->> 'email' END AS email,
       CASE WHEN 'domain' IN has THEN doc ->> 'domain'
            WHEN 'order' IN has THEN doc ->> 'link' END AS domain,
       CASE WHEN 'order' IN has THEN TRY_CAST(doc ->> 'orderId' AS BIGINT) END AS order_id,
       CASE WHEN 'amount' IN has THEN TRY_CAST(doc ->> 'amount' AS INT) END AS amount,
       CASE WHEN 'order' IN has THEN TRY_CAST(doc ->> 'price' AS DOUBLE) END AS price,
       CASE WHEN 'balance' IN has THEN TRY_CAST(doc ->> 'balance' AS DOUBLE) END AS balance,
       cancelling AS cancel_at_period_end, started_at AS start_date, canceled_at,
       TRY_CAST(doc ->> 'createdAt' AS TIMESTAMP) AS created_at
FROM {{parsed_documents}}
JOIN targets USING (collection)
LEFT JOIN (SELECT * RENAME (id AS billed) FROM {{subscriptions}})
       ON billed = id AND 'billing' IN has
