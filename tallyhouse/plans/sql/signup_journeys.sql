WITH viewed AS (
    SELECT DISTINCT user_pseudo_id AS viewer, event_timestamp, page_path
    FROM web_events
    WHERE event_name = 'page_view' AND page_path IS NOT NULL
)
SELECT user_pseudo_id, make_timestamp(t.first_seen) AS first_seen,
       make_timestamp(signup) AS signup_at, (signup - t.first_seen) / 1e6 AS seconds_to_signup,
       source, count(page_path) AS pages_before,
       coalesce(string_agg(page_path, ' > ' ORDER BY event_timestamp, page_path), '') AS path
FROM {{first_touches}} t LEFT JOIN viewed ON viewer = user_pseudo_id AND event_timestamp < signup
WHERE signup IS NOT NULL
GROUP BY ALL
