SELECT u.id AS user_id, email, balance, s.id AS subscription_doc_id, plan, stripe_status,
       canceled_at
FROM {{users}} u LEFT JOIN {{subscriptions}} s ON s.user_id = u.id
WHERE balance < 100
