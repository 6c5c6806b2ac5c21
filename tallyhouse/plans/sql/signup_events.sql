SELECT user_pseudo_id, event_timestamp, traffic_source.source
FROM web_events
WHERE contains([p.value.string_value FOR p IN event_params IF p.key = 'page_location'][1],
               '/auth/google-success')
