SELECT id, TRY_CAST(doc ->> 'orderId' AS BIGINT) AS order_id, doc ->> 'link' AS domain,
       TRY_CAST(doc ->> 'price' AS DOUBLE) AS price, doc ->> 'status' AS status,
       doc ->> 'paymentStatus' AS payment_status, doc ->> 'buyerEmail' AS buyer_email,
       TRY_CAST(doc ->> 'createdAt' AS TIMESTAMP) AS created_at
FROM {{parsed_documents}}
WHERE collection = 'orders'
