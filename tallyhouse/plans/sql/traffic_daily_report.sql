SELECT date, count(DISTINCT visit) AS sessions, count(DISTINCT user_pseudo_id) AS total_users,
       count(DISTINCT user_pseudo_id) FILTER (event_name = 'first_visit') AS new_users,
       count(*) FILTER (event_name = 'page_view') AS pageviews,
       count(DISTINCT visit) FILTER (visit.engaged) AS engaged_sessions,
       list_avg([v.seconds FOR v IN list(DISTINCT visit)]) AS avg_session_duration,
       1 - engaged_sessions / nullif(sessions, 0) AS bounce_rate
FROM {{session_events}}
GROUP BY date
