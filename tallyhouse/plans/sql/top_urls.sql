SELECT row_number() OVER (ORDER BY count(*) DESC, url NULLS LAST)::INT AS rank, url,
       count(*) AS hits
FROM activity_logs
GROUP BY url
QUALIFY rank <= 30
