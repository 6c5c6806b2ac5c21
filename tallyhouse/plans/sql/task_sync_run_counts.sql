SELECT fetched_at, count(*) AS fetched, count(*) FILTER (outcome = 'new') AS new_tasks,
       count(*) FILTER (outcome = 'updated') AS updated_tasks,
       count(*) FILTER (outcome = 'unchanged') AS unchanged_tasks,
       (sum(new_tasks) OVER (ORDER BY fetched_at))::BIGINT AS stored_tasks
FROM {{replayed_fetches}}
GROUP BY fetched_at
