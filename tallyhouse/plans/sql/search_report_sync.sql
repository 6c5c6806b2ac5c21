WITH named AS (
    SELECT payload_id, place, site, report, start_date, end_date,
           entry ->> '$.keys[0]' AS dimension,
           coalesce(TRY_CAST(entry ->> 'clicks' AS BIGINT), 0) AS clicks,
           coalesce(TRY_CAST(entry ->> 'impressions' AS BIGINT), 0) AS impressions,
           coalesce(TRY_CAST(entry ->> 'ctr' AS DOUBLE), 0) AS ctr,
           coalesce(TRY_CAST(entry ->> 'position' AS DOUBLE), 0) AS position
    FROM {{report_rows}}
    WHERE dimension IS NOT NULL
)
SELECT * EXCLUDE (payload_id, place)
FROM named
WHERE report IN ('search_query', 'search_page', 'search_country', 'search_device')
  AND start_date IS NOT NULL AND end_date IS NOT NULL
QUALIFY payload_id = max(payload_id) OVER (PARTITION BY site, report, start_date, end_date)
UNION ALL BY NAME
SELECT * EXCLUDE (payload_id, place, start_date, end_date)
FROM named
WHERE report = 'search_date'
QUALIFY row_number() OVER (PARTITION BY site, dimension ORDER BY payload_id DESC, place DESC) = 1
