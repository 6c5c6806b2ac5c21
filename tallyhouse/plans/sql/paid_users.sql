SELECT doc ->> 'email' AS email FROM {{parsed_documents}}
WHERE collection = 'stripePayments' AND (doc ->> 'paymentStatus') = 'completed'
UNION
SELECT buyer_email FROM {{purchase_orders}} WHERE status IN ('completed', 'paid')
UNION
SELECT email FROM {{users}} WHERE id IN (SELECT user_id FROM {{subscriptions}} WHERE is_active)
