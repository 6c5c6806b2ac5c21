WITH history AS {{task_status_history}}, finished AS (
    SELECT status, next_status, hours, count(*) OVER (PARTITION BY status) AS size,
           100 * row_number() OVER (PARTITION BY status ORDER BY hours) AS reach
    FROM history
    WHERE NOT is_current
), waits AS (
    SELECT status, avg(hours) AS mean_hours, min(hours) FILTER (reach >= 50 * size) AS p50_hours,
           min(hours) FILTER (reach >= 90 * size) AS p90_hours,
           min(hours) FILTER (reach >= 99 * size) AS p99_hours
    FROM finished
    GROUP BY status
), usual AS (
    SELECT status, next_status AS usual_next_status, count(*) / size AS usual_next_share
    FROM finished
    GROUP BY status, next_status, size
    QUALIFY row_number() OVER (PARTITION BY status ORDER BY count(*) DESC, next_status NULLS LAST) = 1
), totals AS (
    SELECT status, count(*) AS spells, count(*) FILTER (is_current) AS open_spells
    FROM history
    GROUP BY status
)
SELECT t.*, w.* EXCLUDE (status), u.* EXCLUDE (status)
FROM totals t
LEFT JOIN waits w ON w.status IS NOT DISTINCT FROM t.status
LEFT JOIN usual u ON u.status IS NOT DISTINCT FROM t.status
