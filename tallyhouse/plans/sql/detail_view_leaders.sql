SELECT email, count(*) AS opens, rank() OVER (ORDER BY opens DESC) AS rank,
       (sum(opens) OVER ())::BIGINT AS total_opens, count(*) OVER () AS total_users
FROM modal_opens
WHERE email IS NOT NULL
GROUP BY email
