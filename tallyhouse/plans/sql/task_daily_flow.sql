WITH days AS (SELECT DATE '2025-06-16' - back::INT AS date FROM range(90) t(back))
SELECT date, status, count(*) FILTER (entered_at::DATE = date) AS arrivals,
       count(*) FILTER (left_at::DATE = date) AS departures,
       count(*) FILTER (left_at IS NULL OR left_at::DATE > date) AS waiting
FROM days JOIN {{task_status_history}} h ON entered_at::DATE <= date
GROUP BY date, status
