SELECT p.id AS project_id, name, domain, count(c.id) AS prospects,
       count(*) FILTER (status = 'done') AS done
FROM {{projects}} p LEFT JOIN {{prospects}} c ON c.project_id = p.id
GROUP BY ALL
ORDER BY prospects DESC, p.id
LIMIT 10
