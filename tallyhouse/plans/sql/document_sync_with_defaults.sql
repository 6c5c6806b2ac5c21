WITH defaults(collection, fallback) AS (VALUES
    ('users', '{"balance": 0, "isPublisher": false}'),
    ('subscriptions', '{"amount": 0, "cancelAtPeriodEnd": false}'),
    ('stripePayments', '{"amount": 0, "currency": "usd"}'),
    ('orders', '{"price": 0}'),
    ('internalPayments', '{"amount": 0}')
), filled AS (
    SELECT collection, id,
           map(json_keys(fallback),
               [if(json_exists(doc, key), doc ->> key, fallback ->> key)
                FOR key IN json_keys(fallback)]) AS field
    FROM {{parsed_documents}} JOIN defaults USING (collection)
)
SELECT collection, id, TRY_CAST(field['balance'] AS DOUBLE) AS balance,
       TRY_CAST(field['isPublisher'] AS BOOLEAN) AS is_publisher,
       TRY_CAST(field['amount'] AS INT) AS amount,
       if(collection = 'subscriptions', 'usd', field['currency']) AS currency,
       TRY_CAST(field['cancelAtPeriodEnd'] AS BOOLEAN) AS cancel_at_period_end,
       TRY_CAST(field['price'] AS DOUBLE) AS price
FROM filled
