WITH targets(metric, table_name, label, counted) AS (VALUES
    ('Device', 'ux_devices', 'name', 'sessionsCount'),
    ('Country', 'ux_countries', 'name', 'sessionsCount'),
    ('Browser', 'ux_browsers', 'name', 'sessionsCount'),
    ('OS', 'ux_os', 'name', 'sessionsCount'),
    ('PopularPages', 'ux_pages', 'url', 'visitsCount')
)
SELECT table_name, payload_id, site, snapshot_time, entry ->> label AS name,
       coalesce(TRY_CAST(entry ->> counted AS BIGINT), 0) AS quantity
FROM (SELECT *, unnest(entries) AS entry FROM {{ux_groups}}) JOIN targets USING (metric)
