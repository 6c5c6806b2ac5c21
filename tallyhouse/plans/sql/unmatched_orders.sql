SELECT status, payment_status, count(*) AS order_count
FROM {{purchase_orders}} ANTI JOIN {{task_sync}} ON order_number = order_id
GROUP BY ALL
