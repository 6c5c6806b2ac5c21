SELECT DISTINCT ON (site) *
FROM {{ux_snapshot_sync}}
ORDER BY site, snapshot_time DESC, payload_id DESC
