SELECT recording_id, title, created_at AS date, true AS embedded, count(*) AS chunks,
       1536 AS vector_size
FROM {{rendered_listings}} JOIN {{listing_chunks}} USING (fetch_id)
GROUP BY fetch_id, recording_id, title, created_at
QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY recording_id)
