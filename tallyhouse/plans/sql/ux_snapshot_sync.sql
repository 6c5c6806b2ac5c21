WITH firsts AS (
    SELECT payload_id, metric, arg_max(entries, place)[1] AS entry
    FROM {{ux_groups}}
    WHERE len(entries) > 0
      AND metric IN ('Traffic', 'ScrollDepth', 'EngagementTime', 'DeadClickCount',
                     'RageClickCount', 'QuickbackClick', 'ScriptErrorCount')
    GROUP BY ALL
), texts AS (
    SELECT payload_id, json_group_object(metric, entry) AS g,
           g ->> '$.Traffic.totalSessionCount' AS total_sessions,
           g ->> '$.Traffic.totalBotSessionCount' AS bot_sessions,
           g ->> '$.Traffic.distinctUserCount' AS distinct_users,
           g ->> '$.Traffic.pagesPerSessionPercentage' AS pages_per_session,
           g ->> '$.ScrollDepth.averageScrollDepth' AS avg_scroll_depth,
           g ->> '$.EngagementTime.totalTime' AS total_time_sec,
           g ->> '$.EngagementTime.activeTime' AS active_time_sec,
           g ->> '$.DeadClickCount.sessionsWithMetricPercentage' AS dead_click_pct,
           g ->> '$.DeadClickCount.subTotal' AS dead_clicks,
           g ->> '$.RageClickCount.sessionsWithMetricPercentage' AS rage_click_pct,
           g ->> '$.RageClickCount.subTotal' AS rage_clicks,
           g ->> '$.QuickbackClick.sessionsWithMetricPercentage' AS quickback_pct,
           g ->> '$.QuickbackClick.subTotal' AS quickbacks,
           g ->> '$.ScriptErrorCount.sessionsWithMetricPercentage' AS script_error_pct
    FROM firsts
    GROUP BY payload_id
)
SELECT payload_id, site, fetched_at AS snapshot_time,
       24 * least(greatest(coalesce(num_days, 3), 1), 3)::BIGINT AS period_hours,
       ifnull(TRY_CAST(COLUMNS('^(.*(sessions|users|_sec|clicks|quickbacks))$') AS BIGINT), 0)
           AS '\1',
       ifnull(TRY_CAST(COLUMNS('^(.*(_session|_depth|_pct))$') AS DOUBLE), 0) AS '\1'
FROM texts JOIN report_payloads USING (payload_id)
