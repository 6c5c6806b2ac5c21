-- A row is stored if any run sees it while it is within seven days of that run's cursor.
WITH source(log_name, moment, landed_at) AS (
    SELECT 'activity_logs', timestamp, landed_at FROM activity_logs
    UNION ALL SELECT 'modal_opens', timestamp, landed_at FROM modal_opens
    UNION ALL SELECT 'not_found_domains', created_at, landed_at FROM not_found_domains
), seen AS (
    SELECT *, (landed_at >= TIMESTAMPTZ '2025-05-01 00:00:00+00')::INT
              + (landed_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00')::INT AS run,
           max(moment) OVER (
               PARTITION BY log_name ORDER BY run RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS reached
    FROM source
)
SELECT log_name, make_timestamp(epoch_us(moment))::DATE AS day, count(*) AS row_count,
       min(moment) AS first_time, max(moment) AS last_time
FROM seen
WHERE reached IS NULL OR moment >= reached - INTERVAL 168 HOUR
GROUP BY ALL
