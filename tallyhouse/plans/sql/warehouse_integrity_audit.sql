WITH collections(collection, table_name, links, keys) AS (VALUES
    ('users', 'users', ['companyId'], ['email']),
    ('subscriptions', 'subscriptions', ['userId', 'companyId'], ['subscriptionId']),
    ('stripePayments', 'payments', ['userId', 'companyId'], ['paymentIntentId']),
    ('companies', 'companies', ['ownerId'], []),
    ('orders', 'purchase_orders', ['userId', 'companyId', 'stripePaymentId'], ['orderId']),
    ('userUnlocks', 'user_unlocks', ['userId', 'companyId'], []),
    ('internalPayments', 'unit_payments', ['userId', 'companyId'], []),
    ('projects', 'projects', ['userId', 'companyId'], []),
    ('projectProspects', 'prospects', ['projectId', 'userId', 'companyId'], []),
    ('projectCompletedOrders', 'completed_orders', ['projectId', 'userId'], []),
    (NULL, 'activity_logs', ['userId', 'email'], []),
    (NULL, 'modal_opens', ['userId', 'email'], []),
    (NULL, 'order_tasks', ['orderNumber'], ['orderNumber'])
), checks AS (
    SELECT 'reference' AS kind, table_name, unnest(links) AS field FROM collections
    UNION ALL
    SELECT 'unique', table_name, unnest(keys) FROM collections
), records AS (
    SELECT table_name, id, doc FROM {{parsed_documents}} JOIN collections USING (collection)
    UNION
    SELECT 'activity_logs', id::VARCHAR, to_json({userId: user_id, email: email}) FROM activity_logs
    UNION
    SELECT 'modal_opens', id::VARCHAR, to_json({userId: user_id, email: email}) FROM modal_opens
    UNION
    SELECT 'order_tasks', task_id, to_json({orderNumber: order_number}) FROM {{task_sync}}
), targets AS (
    SELECT unnest(CASE table_name WHEN 'users' THEN ['userId', 'ownerId']
                                  WHEN 'companies' THEN ['companyId']
                                  WHEN 'projects' THEN ['projectId']
                                  WHEN 'payments' THEN ['stripePaymentId'] END) AS field,
           id AS value, true AS is_known
    FROM records
    UNION
    SELECT 'email', doc ->> 'email', true FROM records WHERE table_name = 'users'
    UNION
    SELECT 'orderNumber', order_id::VARCHAR, true FROM {{purchase_orders}}
), cells AS (
    SELECT kind, table_name, field, id,
           CASE WHEN field = 'orderId' THEN TRY_CAST(doc ->> field AS BIGINT)::VARCHAR
                WHEN kind = 'reference' AND field LIKE '%Id' AND collection IS NOT NULL
                THEN nullif(doc ->> field, '')
                ELSE doc ->> field END AS value
    FROM checks JOIN collections USING (table_name) LEFT JOIN records USING (table_name)
), judged AS (
    SELECT *, value IS NOT NULL AND if(
               kind = 'unique',
               count(*) OVER (PARTITION BY kind, table_name, field, value) > 1,
               is_known IS NULL
           ) AS fails
    FROM cells LEFT JOIN targets USING (field, value)
)
SELECT kind, table_name, lower(regexp_replace(field, '([A-Z])', '_\1', 'g')) AS column_name,
       count(id) AS checked, count(id) - count(value) AS missing,
       count(*) FILTER (fails) AS failed, count(DISTINCT value) FILTER (fails) AS failed_values
FROM judged
GROUP BY kind, table_name, field
