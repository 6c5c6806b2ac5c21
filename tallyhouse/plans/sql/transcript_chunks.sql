SELECT recording_id, chunk_no, text, line_count, meeting, date
FROM {{rendered_listings}} JOIN {{listing_chunks}} USING (fetch_id)
WHERE outcome = 'new'
