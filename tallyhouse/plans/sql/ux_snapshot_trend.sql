SELECT payload_id, site, make_timestamp(epoch_us(snapshot_time))::DATE AS date,
       row_number() OVER (PARTITION BY site ORDER BY snapshot_time, payload_id)::INT AS seq,
       total_sessions, distinct_users, rage_click_pct,
       seq = count(*) OVER (PARTITION BY site) AS is_latest
FROM {{ux_snapshot_sync}}
