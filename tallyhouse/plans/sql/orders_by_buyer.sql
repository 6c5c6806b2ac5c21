SELECT buyer_email, count(*) AS total_orders, count(*) FILTER (submitted) AS submitted_orders,
       count(*) FILTER (paid) AS paid_orders,
       coalesce(sum(price) FILTER (paid), 0) AS total_revenue,
       coalesce(sum(price) FILTER (submitted), 0) AS total_spent
FROM (
    SELECT *, status <> 'created' AS submitted, payment_status IN ('paid', 'published') AS paid
    FROM {{purchase_orders}}
)
GROUP BY buyer_email
