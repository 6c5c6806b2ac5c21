SELECT recording_id, title, file_name, content, synced_at
FROM {{rendered_listings}}
WHERE outcome = 'new'
