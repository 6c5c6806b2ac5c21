WITH latest AS (
    SELECT DISTINCT ON (recording_id) *,
           coalesce(len([i FOR i IN calendar_invitees IF i.is_external]), 0) AS guests,
           len([i FOR i IN calendar_invitees
                IF i.email ILIKE '%@agency.example' OR i.email ILIKE '%@bulkbuyer.example'])
               AS customers
    FROM meetings
    ORDER BY recording_id, fetch_id DESC
), tested AS (
    SELECT *, unnest(['customer_calls', 'internal', 'by_recorder']) AS selection,
           unnest([team IN ('Sales', 'Product') AND guests > 0 AND customers > 0, guests = 0,
                   recorded_by IN ('staff0@shop.example', 'staff1@shop.example')]) AS met
    FROM latest
    WHERE TRY_CAST(created_at AS TIMESTAMP) > TIMESTAMP '2025-02-01'
      AND TRY_CAST(created_at AS TIMESTAMP) < TIMESTAMP '2025-06-01'
)
SELECT selection, recording_id, meeting_title, created_at, recorded_by, team, action_items
FROM tested
WHERE met
