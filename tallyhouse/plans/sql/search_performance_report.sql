SELECT report, dimension, coalesce(sum(clicks), 0)::BIGINT AS clicks,
       coalesce(sum(impressions), 0)::BIGINT AS impressions,
       coalesce(sum(clicks), 0) / nullif(sum(impressions), 0) AS ctr,
       sum(position * impressions) FILTER (NOT isnan(position))
           / nullif(sum(impressions) FILTER (NOT isnan(position)), 0) AS position
FROM (
    SELECT *, unnest(['date', 'query', 'page', 'country', 'device', 'query_contains']) AS report,
           unnest([data_date::VARCHAR, query, page, country, device,
                   CASE WHEN query ILIKE '%free%' THEN query END]) AS dimension,
           unnest([7, 25, 25, 15, 25, 25]) AS kept
    FROM search_impressions
    WHERE data_date BETWEEN DATE '2025-06-09' AND DATE '2025-06-15'
)
WHERE dimension IS NOT NULL
GROUP BY report, dimension, kept
QUALIFY row_number() OVER (PARTITION BY report ORDER BY coalesce(sum(clicks), 0) DESC, dimension)
        <= kept
