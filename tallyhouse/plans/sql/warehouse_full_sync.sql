WITH stored(source, table_name) AS (
    SELECT 'logs', 'activity_logs' FROM activity_logs
    UNION ALL SELECT 'logs', 'modal_opens' FROM modal_opens
    UNION ALL SELECT 'logs', 'not_found_domains' FROM not_found_domains
    UNION ALL SELECT 'documents', table_name FROM {{document_sync}}
    UNION ALL SELECT 'tasks', 'order_tasks' FROM (SELECT DISTINCT id FROM task_payloads)
    UNION ALL SELECT 'tasks', 'task_' || kind || 's' FROM {{task_children_sync}}
    UNION ALL SELECT 'search', report FROM {{search_report_sync}}
    UNION ALL SELECT 'traffic', 'traffic_daily' FROM {{traffic_daily_sync}}
    UNION ALL SELECT 'traffic', report FROM {{traffic_range_sync}}
    UNION ALL SELECT 'ux', 'ux_snapshots' FROM {{ux_snapshot_sync}}
    UNION ALL SELECT 'ux', table_name FROM {{ux_breakdown_sync}}
), widths(table_name, column_count) AS (VALUES
    ('activity_logs', 15), ('modal_opens', 8), ('not_found_domains', 3),
    ('users', 11), ('subscriptions', 19), ('payments', 16), ('companies', 7),
    ('purchase_orders', 15), ('user_unlocks', 7), ('unit_payments', 9), ('projects', 8),
    ('prospects', 12), ('completed_orders', 9),
    ('order_tasks', 23), ('task_comments', 10), ('task_attachments', 11),
    ('search_date', 9), ('search_query', 11), ('search_page', 11), ('search_country', 11),
    ('search_device', 11),
    ('traffic_daily', 12), ('traffic_pages', 12), ('traffic_sources', 13),
    ('traffic_countries', 11),
    ('ux_snapshots', 18), ('ux_devices', 5), ('ux_countries', 5), ('ux_browsers', 5), ('ux_os', 5),
    ('ux_pages', 5)
)
SELECT source, table_name, count(*) AS row_count, column_count
FROM stored JOIN widths USING (table_name)
GROUP BY ALL
