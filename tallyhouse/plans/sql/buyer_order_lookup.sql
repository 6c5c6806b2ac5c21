WITH placed AS {{purchase_orders}}, found AS (
    SELECT 'order' AS lookup, * FROM placed WHERE order_id = 122
    UNION ALL
    SELECT 'buyer', * FROM placed WHERE buyer_email = 'feed@bulkbuyer.example'
)
SELECT lookup, id AS order_doc_id, order_id, found.domain, price, found.status AS order_status,
       payment_status, created_at::DATE AS order_date, task_id, t.status AS fulfilment, date_done,
       assignee_names
FROM found LEFT JOIN {{task_sync}} t ON order_number = order_id
