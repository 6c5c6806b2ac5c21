WITH fetches AS (
    SELECT id, fetch_id, f.status.status AS state, outcome <> 'unchanged' AS is_accepted,
           fetch_id >= first(fetch_id) OVER (ORDER BY fetched_at DESC, fetch_id) AS is_latest
    FROM {{replayed_fetches}} f
)
SELECT id AS task_id, max(f.fetch_id) FILTER (is_accepted) AS fetch_id,
       arg_max_null(state, f.fetch_id) FILTER (is_accepted) AS status,
       max(f.fetch_id) FILTER (is_accepted AND NOT is_latest) AS old_fetch_id,
       arg_max_null(state, f.fetch_id) FILTER (is_accepted AND NOT is_latest) AS old_status
FROM fetches f
GROUP BY id
HAVING bool_or(is_latest)
