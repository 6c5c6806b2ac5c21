WITH known AS {{projects}}
SELECT count(*) AS projects, count(DISTINCT user_id) AS owners,
       (SELECT count(*) FROM {{prospects}} WHERE project_id IN (SELECT id FROM known)) AS prospects,
       (SELECT count(*) FROM {{completed_orders}} WHERE project_id IN (SELECT id FROM known))
           AS completed_orders
FROM known
