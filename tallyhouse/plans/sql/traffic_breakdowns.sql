WITH visited AS {{session_events}}, keyed AS (
    SELECT 'sources' AS report, 1000 AS kept, [source, medium, campaign] AS dims, * FROM visited
    UNION ALL
    SELECT 'geo', 2000, [country, city], * FROM visited
    UNION ALL
    SELECT 'devices', 10, [device], * FROM visited
)
SELECT report, dims[1] AS dim_1, dims[2] AS dim_2, dims[3] AS dim_3,
       count(DISTINCT visit) AS sessions, count(DISTINCT user_pseudo_id) AS users,
       count(DISTINCT user_pseudo_id) FILTER (event_name = 'first_visit') AS new_users,
       count(*) FILTER (event_name = 'page_view') AS pageviews,
       count(DISTINCT visit) FILTER (NOT visit.engaged) / nullif(sessions, 0) AS bounce_rate
FROM keyed
GROUP BY report, kept, dims
QUALIFY row_number() OVER (
    PARTITION BY report ORDER BY sessions DESC, dim_1 NULLS LAST, dim_2 NULLS LAST, dim_3 NULLS LAST
) <= kept
