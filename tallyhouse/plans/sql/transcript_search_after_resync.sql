WITH chunks AS (
    SELECT recording_id, chunk_no, text, meeting, date
    FROM {{rendered_listings}} JOIN {{listing_chunks}} USING (fetch_id)
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY recording_id)
)
SELECT * FROM {{chunk_hits}}
