SELECT status,
       list_position(['new orders', 'outreach', 'review + capture', 'sent to seller/marketplace',
                      'edits', 'stuck/delay', 'completed', 'cancelled'], status) AS stage,
       count(*) AS tasks, floor(0.5 + 1000 * tasks / sum(tasks) OVER ()) / 10 AS pct
FROM {{task_sync}}
GROUP BY status
