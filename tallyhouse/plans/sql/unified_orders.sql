SELECT o.id AS order_doc_id, order_id, o.domain AS publisher, buyer_email, price,
       o.status AS order_status, payment_status, task_id, t.status AS task_status,
       date_done AS completed_at
FROM {{purchase_orders}} o JOIN {{task_sync}} t ON order_number = order_id
