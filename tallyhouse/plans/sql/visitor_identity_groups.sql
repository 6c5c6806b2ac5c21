WITH RECURSIVE links AS (
    SELECT DISTINCT user_pseudo_id AS visitor, user_id FROM web_events WHERE visitor IS NOT NULL
), reached(origin, visitor) AS (
    SELECT visitor, visitor FROM links
    UNION
    SELECT origin, there.visitor
    FROM reached JOIN links here USING (visitor) JOIN links there USING (user_id)
)
SELECT origin AS user_pseudo_id, min(visitor) AS identity_id, count(DISTINCT visitor) AS visitors,
       count(DISTINCT user_id) AS accounts
FROM reached JOIN links USING (visitor)
GROUP BY origin
