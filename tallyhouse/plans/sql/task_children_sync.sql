WITH accepted AS (
    SELECT * FROM {{replayed_fetches}} WHERE outcome <> 'unchanged'
), children AS (
    SELECT fetch_id, place, 'comment' AS kind, c.id AS child_id, task_id,
           epoch_ms(TRY_CAST(c.date AS BIGINT)) AS posted_at, c.comment_text,
           c.user.id AS user_id, c.user.username AS user_name, c.user.email AS user_email
    FROM (SELECT id AS task_id, fetch_id, unnest(comments) AS c,
                 generate_subscripts(comments, 1) AS place FROM accepted)
    UNION ALL BY NAME
    SELECT fetch_id, place, 'attachment' AS kind, a.id AS child_id, task_id,
           epoch_ms(TRY_CAST(a.date AS BIGINT)) AS posted_at, a.title, a.extension, a.mimetype,
           a.size AS size_bytes, a.url
    FROM (SELECT id AS task_id, fetch_id, unnest(attachments) AS a,
                 generate_subscripts(attachments, 1) AS place FROM accepted)
)
SELECT * EXCLUDE (fetch_id, place)
FROM children
WHERE child_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, child_id ORDER BY fetch_id DESC, place DESC) = 1
