WITH per_plan AS (
    SELECT plans.plan,
           count(DISTINCT email) FILTER (size IS NOT NULL)::DOUBLE AS search_users,
           count(size)::DOUBLE AS searches,
           coalesce(sum(size), 0)::DOUBLE AS domains,
           domains / nullif(search_users, 0) AS domains_per_user,
           count(DISTINCT (email, date)) FILTER (size IS NOT NULL)
               / nullif(search_users, 0) AS search_days_per_user,
           100 * count(*) FILTER (size > 200) / nullif(searches, 0) AS large_search_pct,
           count(*) FILTER (contains(url, 'google-sheet'))
               / nullif(count(DISTINCT email) FILTER (contains(url, 'google-sheet')), 0)
               AS sheet_exports_per_user,
           count(*) FILTER (contains(url, 'project'))
               / nullif(count(DISTINCT email) FILTER (contains(url, 'project')), 0)
               AS project_actions_per_user
    FROM unnest(['free', 'standard', 'business']) AS plans(plan)
    LEFT JOIN {{recent_requests}} logs ON logs.plan = plans.plan AND email IS NOT NULL
    GROUP BY plans.plan
)
SELECT metric, max(amount) FILTER (plan = 'free') AS free,
       max(amount) FILTER (plan = 'standard') AS standard,
       max(amount) FILTER (plan = 'business') AS business, standard / nullif(free, 0) AS gap
FROM per_plan UNPIVOT INCLUDE NULLS (amount FOR metric IN (COLUMNS(* EXCLUDE (plan))))
GROUP BY metric
