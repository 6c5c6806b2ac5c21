WITH accepted AS (
    SELECT id AS task_id, fetch_id, f.status.status AS status,
           coalesce(epoch_ms(TRY_CAST(date_updated AS BIGINT)), make_timestamp(epoch_us(fetched_at)))
               AS seen_at
    FROM {{replayed_fetches}} f
    WHERE outcome <> 'unchanged'
), starts AS (
    SELECT * FROM accepted
    WINDOW own AS (PARTITION BY task_id ORDER BY fetch_id)
    QUALIFY row_number() OVER own = 1 OR status IS DISTINCT FROM lag(status) OVER own
), spells AS (
    SELECT task_id, (row_number() OVER own)::INT AS spell_no, status,
           max(seen_at) OVER own AS entered_at
    FROM starts
    WINDOW own AS (PARTITION BY task_id ORDER BY fetch_id)
)
SELECT *, lead(entered_at) OVER own AS left_at, lead(status) OVER own AS next_status,
       (epoch_us(left_at) - epoch_us(entered_at)) / 3.6e9 AS hours, left_at IS NULL AS is_current
FROM spells
WINDOW own AS (PARTITION BY task_id ORDER BY spell_no)
