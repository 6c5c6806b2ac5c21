SELECT page_path, page_title, count(*) FILTER (event_name = 'page_view') AS pageviews,
       count(DISTINCT user_pseudo_id) AS users,
       list_avg([v.seconds FOR v IN list(DISTINCT visit)]) AS avg_session_duration,
       count(DISTINCT visit) FILTER (NOT visit.engaged) / nullif(count(DISTINCT visit), 0)
           AS bounce_rate
FROM {{session_events}}
GROUP BY page_path, page_title
ORDER BY pageviews DESC, page_path NULLS LAST, page_title NULLS LAST
LIMIT 5000
