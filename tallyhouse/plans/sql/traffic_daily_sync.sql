SELECT site, try_strptime(d[1], '%Y%m%d')::DATE AS date, TRY_CAST(m[1] AS BIGINT) AS sessions,
       TRY_CAST(m[2] AS BIGINT) AS total_users, TRY_CAST(m[3] AS BIGINT) AS new_users,
       TRY_CAST(m[4] AS BIGINT) AS pageviews, TRY_CAST(m[5] AS DOUBLE) AS avg_session_duration,
       TRY_CAST(m[6] AS DOUBLE) AS bounce_rate, TRY_CAST(m[7] AS BIGINT) AS engaged_sessions
FROM {{traffic_rows}}
WHERE report = 'traffic_daily' AND d[1] SIMILAR TO '\d{8}' AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site, date ORDER BY payload_id DESC, place DESC) = 1
