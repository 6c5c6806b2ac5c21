SELECT *
FROM (VALUES
    ('price_search', 'domains/search'),
    ('catalogue', 'domains/list'),
    ('details', 'tracking/resources-modal-open'),
    ('csv_export', 'domains/download-csv'),
    ('sheet_export', 'domains/google-sheet'),
    ('projects', 'projects'),
    ('favorites', 'favorite'),
    ('unlock_view', 'user-unlocks/my-unlocks'),
    ('unlock_action', 'user-unlocks/unlock'),
    ('web_scan_view', 'google-search/config/'),
    ('web_scan_action', 'google-search/search'),
    ('link_scan_view', 'referring-domains/list'),
    ('link_scan_action', 'referring-domains/check')
) AS features(feature, prefix)
