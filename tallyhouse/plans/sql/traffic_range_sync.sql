WITH named AS (
    SELECT payload_id, site, report, start_date, end_date, d[1] AS dim_1,
           if(report = 'traffic_pages', nullif(left(d[2], 500), ''), d[2]) AS dim_2,
           CASE report WHEN 'traffic_sources' THEN coalesce(d[3], '(not set)') END AS dim_3,
           CASE report WHEN 'traffic_pages' THEN [NULL, m[2], NULL, m[1], m[3], m[4]]
                       WHEN 'traffic_sources' THEN [m[1], m[2], m[3], NULL, NULL, m[4]]
                       ELSE [m[1], m[2], NULL, m[3]] END AS v
    FROM {{traffic_rows}}
    WHERE report IN ('traffic_pages', 'traffic_sources', 'traffic_countries')
      AND start_date IS NOT NULL AND end_date IS NOT NULL
), faulty AS (
    SELECT payload_id FROM named WHERE report <> 'traffic_pages'
    GROUP BY payload_id, dim_1, dim_2, dim_3 HAVING count(*) > 1
)
SELECT * EXCLUDE (payload_id, v), TRY_CAST(v[1] AS BIGINT) AS sessions,
       TRY_CAST(v[2] AS BIGINT) AS users, TRY_CAST(v[3] AS BIGINT) AS new_users,
       TRY_CAST(v[4] AS BIGINT) AS pageviews, TRY_CAST(v[5] AS DOUBLE) AS avg_session_duration,
       TRY_CAST(v[6] AS DOUBLE) AS bounce_rate
FROM named ANTI JOIN faulty USING (payload_id)
QUALIFY payload_id = max(payload_id) OVER (PARTITION BY site, report, start_date, end_date)
