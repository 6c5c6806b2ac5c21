SELECT user_pseudo_id, event_timestamp AS first_seen, traffic_source.source, traffic_source.medium,
       min(event_timestamp)
           FILTER (event_name = 'page_view' AND page_path = '/auth/google-success')
           OVER (PARTITION BY user_pseudo_id) AS signup
FROM web_events
WHERE user_pseudo_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_pseudo_id
    ORDER BY event_timestamp, traffic_source.source NULLS LAST, traffic_source.medium NULLS LAST
) = 1
