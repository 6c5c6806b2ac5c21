SELECT *, CASE plan WHEN 'business' THEN 50000 WHEN 'standard' THEN 5000 ELSE 120 END::BIGINT
           AS allowance,
       allowance - credits AS remaining, least(100 * credits / allowance, 100) AS used_pct,
       CASE WHEN credits > allowance THEN 'over' WHEN credits > 0.8 * allowance THEN 'warning'
            ELSE 'ok' END AS state,
       CASE WHEN credits <= 120 THEN 'free' WHEN credits <= 5000 THEN 'standard'
            ELSE 'business' END AS fitting_plan
FROM (
    SELECT email, date_trunc('month', date)::DATE AS month,
           CASE WHEN bool_or(subscription_type = 'business') THEN 'business'
                WHEN bool_or(subscription_type = 'standard') THEN 'standard'
                ELSE 'free' END AS plan,
           sum(CASE split_part(url, '?', 1)
               WHEN '/api/google-search/search' THEN 60 WHEN '/api/referring-domains/check' THEN 2
               WHEN '/api/link-monitor/check' THEN 1 WHEN '/api/user-unlocks/unlock' THEN 15
               ELSE 0 END)::BIGINT AS credits
    FROM activity_logs
    WHERE email IS NOT NULL
    GROUP BY email, month
)
