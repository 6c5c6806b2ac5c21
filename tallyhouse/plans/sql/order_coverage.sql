SELECT unnest(['orders_only', 'tasks_only', 'both']) AS source,
       unnest([count(*) FILTER (task_id IS NULL), count(*) FILTER (id IS NULL),
               count(*) FILTER (order_number = order_id)]) AS total
FROM {{purchase_orders}} FULL JOIN {{task_sync}} ON order_number = order_id
