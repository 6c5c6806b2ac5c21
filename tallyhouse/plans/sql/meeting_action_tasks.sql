SELECT DISTINCT ON (recording_id, name) recording_id, trim(item, ' ') AS name,
       coalesce(nullif(meeting_title, ''), title, 'Untitled') AS meeting,
       created_at AS meeting_date, url, recorded_by, fetched_at AS queued_at
FROM (SELECT *, unnest(action_items) AS item FROM meetings)
WHERE TRY_CAST(created_at AS TIMESTAMP) > TIMESTAMP '2025-01-10'
  AND team IN ('Sales', 'Product', 'Support')
  AND len([i FOR i IN calendar_invitees IF i.is_external]) > 0
  AND name <> ''
ORDER BY recording_id, name, fetch_id
