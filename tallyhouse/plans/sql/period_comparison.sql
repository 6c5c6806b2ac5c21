WITH periods(period, first_day, last_day) AS (VALUES
    ('current', DATE '2025-04-17', DATE '2025-06-15'),
    ('previous', DATE '2025-02-16', DATE '2025-04-16')
), events AS (
    SELECT *, CASE WHEN user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
                   THEN (user_pseudo_id, session_id) END AS visit,
           max(event_timestamp) OVER s - min(event_timestamp) OVER s > 10000000
               OR sum((event_name = 'page_view')::INT) OVER s >= 2 AS engaged
    FROM web_events
    JOIN periods ON try_strptime(event_date, '%Y%m%d') BETWEEN first_day AND last_day
    WHERE event_date SIMILAR TO '\d{8}'
    WINDOW s AS (PARTITION BY period, user_pseudo_id, session_id)
), measured AS (
    SELECT 'traffic' AS report, period, traffic_source.medium AS dim_1, device AS dim_2,
           unnest(['sessions', 'users', 'pageviews', 'bounce_rate']) AS metric,
           unnest([count(DISTINCT visit), count(DISTINCT user_pseudo_id),
                   count(*) FILTER (event_name = 'page_view'),
                   count(DISTINCT visit) FILTER (NOT engaged) / nullif(count(DISTINCT visit), 0)
           ]) AS value
    FROM events
    GROUP BY 2, 3, 4
    UNION ALL
    SELECT 'search', period, page, country, unnest(['clicks', 'impressions', 'ctr', 'position']),
           unnest([sum(clicks), sum(impressions),
                   coalesce(sum(clicks), 0) / nullif(sum(impressions), 0),
                   sum(position * impressions) FILTER (NOT isnan(position))
                       / nullif(sum(impressions) FILTER (NOT isnan(position)), 0)])
    FROM search_impressions JOIN periods ON data_date BETWEEN first_day AND last_day
    GROUP BY 2, 3, 4
    UNION ALL
    SELECT 'usage', period, subscription_type, method, unnest(['requests', 'users']),
           unnest([count(*), count(DISTINCT email)])
    FROM activity_logs JOIN periods ON date BETWEEN first_day AND last_day
    WHERE contains(url, '/api/domains/')
    GROUP BY 2, 3, 4
)
SELECT report, dim_1, dim_2, metric,
       coalesce(max(value) FILTER (period = 'current'), absent) AS current_value,
       coalesce(max(value) FILTER (period = 'previous'), absent) AS previous_value,
       current_value / nullif(previous_value, 0) AS ratio
FROM (SELECT *, if(metric IN ('bounce_rate', 'ctr', 'position'), NULL, 0) AS absent FROM measured)
GROUP BY report, dim_1, dim_2, metric, absent
