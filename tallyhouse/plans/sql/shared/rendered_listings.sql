-- Every usable meeting listing as a transcript.
SELECT fetch_id, outcome, created_at, recording_id, name AS title,
       format('{}_{}_{}.txt', split_part(created_at, 'T', 1), recording_id,
              trim(left(regexp_replace(name, '[^\pL\pN -]', '_', 'g'), 50))) AS file_name,
       format(E'MEETING: {}\nDATE: {}\nRECORDING_ID: {}\nURL: {}\nINVITEES: {}\n{}\n\n{}',
              name, created_at, recording_id, coalesce(url, ''),
              coalesce(array_to_string([coalesce(i.email, '') FOR i IN calendar_invitees], ', '),
                       ''),
              repeat('=', 80),
              array_to_string([format('[{}] {}: {}', t.timestamp, t.speaker.display_name, t.text)
                               FOR t IN transcript], E'\n')) AS content,
       fetched_at AS synced_at
FROM (
    SELECT *, coalesce(nullif(meeting_title, ''), title, 'Untitled') AS name
    FROM {{judged_listings}}
    WHERE defect IS NULL
)
