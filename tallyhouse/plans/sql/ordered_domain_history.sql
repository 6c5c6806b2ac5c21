SELECT domain, metric, observed_at, value
FROM domain_history
WHERE domain IN (
    SELECT domain FROM {{purchase_orders}} WHERE buyer_email = 'feed@bulkbuyer.example'
)
