WITH listings AS (
    SELECT domain, make_timestamp(epoch_us(observed_at)) AS listed_at, max(value) AS listed_price
    FROM domain_history
    WHERE metric = 'price' AND NOT isnan(value)
    GROUP BY ALL
)
SELECT id AS order_doc_id, o.domain, created_at AS ordered_at, price, listed_price, listed_at,
       (epoch_us(created_at) - epoch_us(listed_at)) / 3.6e9 AS age_hours,
       price / nullif(listed_price, 0) AS price_ratio
FROM {{purchase_orders}} o
LEFT JOIN listings l ON l.domain = o.domain AND listed_at <= created_at
QUALIFY row_number() OVER (PARTITION BY id ORDER BY listed_at DESC) = 1
