WITH events AS (
    SELECT *, try_strptime(event_date, '%Y%m%d')::DATE AS day
    FROM web_events
    WHERE event_date SIMILAR TO '\d{8}'
), seen AS (
    SELECT 'recent' AS request, 10 AS kept, [day::VARCHAR, device] AS dims, *
    FROM events WHERE day BETWEEN DATE '2025-06-07' AND DATE '2025-06-14'
    UNION ALL
    SELECT 'spring', 10000, [country, page_path], *
    FROM events WHERE day BETWEEN DATE '2025-03-01' AND DATE '2025-05-15'
), visited AS (
    SELECT *, CASE WHEN user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
                   THEN {visitor: user_pseudo_id, id: session_id} END AS visit,
           max(event_timestamp) OVER s - min(event_timestamp) OVER s <= 10000000
               AND sum((event_name = 'page_view')::INT) OVER s < 2 AS bounced
    FROM seen
    WINDOW s AS (PARTITION BY request, user_pseudo_id, session_id)
), shown AS (
    SELECT 'buyers' AS request, 25000 AS kept, [query, page, country] AS dims, *
    FROM search_impressions
    WHERE data_date BETWEEN DATE '2025-03-16' AND DATE '2025-06-13'
      AND query ILIKE '%buy%' AND device = 'MOBILE'
    UNION ALL
    SELECT 'abroad', 25, [data_date::VARCHAR, device], *
    FROM search_impressions
    WHERE data_date BETWEEN DATE '2025-02-01' AND DATE '2025-05-31'
      AND country <> 'usa' AND page NOT ILIKE '%/blog/%'
), totals AS (
    SELECT request, kept, dims, ['sessions', 'users', 'bounce_rate'] AS metrics,
           [count(DISTINCT visit), count(DISTINCT user_pseudo_id),
            count(DISTINCT visit) FILTER (bounced) / nullif(count(DISTINCT visit), 0)] AS figures
    FROM visited
    GROUP BY request, kept, dims
    UNION ALL
    SELECT request, kept, dims, ['clicks', 'impressions', 'ctr', 'position'],
           [coalesce(sum(clicks), 0), coalesce(sum(impressions), 0),
            coalesce(sum(clicks), 0) / nullif(sum(impressions), 0),
            sum(position * impressions) FILTER (NOT isnan(position))
                / nullif(sum(impressions) FILTER (NOT isnan(position)), 0)]
    FROM shown
    GROUP BY request, kept, dims
), ranked AS (
    SELECT *, (row_number() OVER (
               PARTITION BY request
               ORDER BY figures[1] DESC, dims[1] NULLS LAST, dims[2] NULLS LAST, dims[3] NULLS LAST
           ))::INT AS rank
    FROM totals
)
SELECT request, rank, unnest(metrics) AS metric, dims[1] AS dim_1, dims[2] AS dim_2,
       dims[3] AS dim_3, unnest(figures) AS value
FROM ranked
WHERE rank <= kept
