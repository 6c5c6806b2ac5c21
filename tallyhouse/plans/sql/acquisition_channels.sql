WITH paying AS (
    SELECT DISTINCT user_pseudo_id AS payer
    FROM web_events SEMI JOIN {{subscriptions}} USING (user_id)
)
SELECT source, medium, count(*) AS visitors, count(signup) AS signups,
       signups / visitors AS signup_rate,
       median((signup - first_seen) / 3.6e9) AS median_hours_to_signup, count(payer) AS subscribers
FROM {{first_touches}} LEFT JOIN paying ON payer = user_pseudo_id
GROUP BY source, medium
