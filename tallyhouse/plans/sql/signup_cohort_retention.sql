WITH accounts AS (
    SELECT id, date_trunc('week', TRY_CAST(doc ->> 'createdAt' AS TIMESTAMP))::DATE AS cohort_week
    FROM {{parsed_documents}}
    WHERE collection = 'users'
), seen AS (
    SELECT DISTINCT user_id, date_trunc('week', date)::DATE AS week FROM activity_logs
), weeks AS (
    SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week_start
    FROM seen
)
SELECT cohort_week, week_start, ((week_start - cohort_week) // 7)::INT AS week_no,
       count(DISTINCT id) AS accounts,
       count(DISTINCT id) FILTER (week = week_start) AS active,
       count(DISTINCT id) FILTER (week >= week_start) AS remaining,
       100 * active / count(DISTINCT id) AS active_pct,
       100 * remaining / count(DISTINCT id) AS remaining_pct
FROM accounts JOIN weeks ON week_start >= cohort_week LEFT JOIN seen ON user_id = id
GROUP BY cohort_week, week_start
