-- The last 30 days' web events, each with the figures of its session.
SELECT *, traffic_source.*, strptime(event_date, '%Y%m%d')::DATE AS date,
       CASE WHEN user_pseudo_id IS NOT NULL AND session_id IS NOT NULL THEN {
           visitor: user_pseudo_id,
           id: session_id,
           seconds: (max(event_timestamp) OVER s - min(event_timestamp) OVER s) / 1e6,
           engaged: max(event_timestamp) OVER s - min(event_timestamp) OVER s > 10000000
                    OR sum((event_name = 'page_view')::INT) OVER s >= 2
       } END AS visit
FROM web_events
WHERE event_date SIMILAR TO '\d{8}' AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
  AND event_date BETWEEN '20250517' AND '20250615'
WINDOW s AS (PARTITION BY user_pseudo_id, session_id)
