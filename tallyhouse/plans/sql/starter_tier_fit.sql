WITH requests AS (
    SELECT *,
           count(*) FILTER (contains(url, '/user-unlocks/unlock'))
               OVER (PARTITION BY user_id, date_trunc('month', date)) AS unlocks,
           count(*) FILTER (url = '/api/google-search/search')
               OVER (PARTITION BY user_id, date) AS scans
    FROM {{recent_requests}}
    WHERE plan = 'free' AND user_id IS NOT NULL
), owned AS (
    SELECT user_id, (SELECT count(*) FROM {{prospects}} WHERE project_id = p.id) AS prospects
    FROM {{projects}} p
), spent AS (
    SELECT nullif(doc ->> 'userId', '') AS user_id,
           coalesce(sum(TRY_CAST(doc ->> 'amount' AS INT)), 0)::BIGINT AS units
    FROM {{parsed_documents}}
    WHERE collection = 'internalPayments' AND (doc ->> 'status') = 'PAID'
      AND TRY_CAST(doc ->> 'createdAt' AS TIMESTAMP) >= DATE '2025-03-18'
    GROUP BY 1, date_trunc('month', TRY_CAST(doc ->> 'createdAt' AS TIMESTAMP))
), measured AS (
    SELECT user_id, coalesce(max(size), 0) AS search_size, max(unlocks) AS monthly_unlocks,
           max(scans) AS daily_scans,
           count(*) FILTER (contains(url, 'download-csv')) AS csv_exports,
           count(*) FILTER (contains(url, '/google-sheet')) AS sheet_exports,
           (SELECT count(*) FROM owned WHERE user_id = r.user_id) AS projects,
           (SELECT coalesce(max(prospects), 0) FROM owned WHERE user_id = r.user_id)
               AS project_size,
           (SELECT coalesce(max(units), 0) FROM spent WHERE user_id = r.user_id) AS monthly_units
    FROM requests r
    GROUP BY user_id
)
SELECT *, CASE
    WHEN search_size > 1000 OR projects > 3 OR project_size > 3000 OR monthly_units > 5000
    THEN 'business'
    WHEN search_size > 200 OR monthly_unlocks > 400 OR daily_scans > 30 OR sheet_exports > 0
         OR projects > 2 OR project_size > 500 OR monthly_units > 1200
    THEN 'standard'
    WHEN search_size > 50 OR monthly_unlocks > 40 OR daily_scans > 5 OR csv_exports > 0
         OR projects > 1 OR project_size > 100 OR monthly_units > 120
    THEN 'starter' ELSE 'free' END AS tier
FROM measured
