SELECT status, count(*) AS prospects,
       floor(0.5 + 1000 * prospects / sum(prospects) OVER ()) / 10 AS pct
FROM {{prospects}}
GROUP BY status
