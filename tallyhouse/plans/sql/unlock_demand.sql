WITH days AS (
    SELECT email, count(*) AS n, count(*) OVER (PARTITION BY email) AS visits
    FROM {{recent_free_requests}}
    WHERE contains(url, '/user-unlocks/unlock')
    GROUP BY email, date
)
SELECT segment, count(DISTINCT email) AS users, coalesce(sum(n), 0)::BIGINT AS unlocks,
       count(n) AS unlock_days, count(*) FILTER (n >= 3) AS capped_days,
       count(DISTINCT email) FILTER (n >= 3) AS capped_users,
       100 * capped_days / nullif(unlock_days, 0) AS capped_pct
FROM unnest(['1', '2', '3+', 'all']) AS segments(segment)
LEFT JOIN days ON segment IN ('all', if(visits >= 3, '3+', visits::VARCHAR))
GROUP BY segment
