SELECT recording_id, title, created_at AS date, true AS embedded, count(*) AS chunks,
       1536 AS vector_size
FROM {{rendered_listings}} JOIN {{listing_chunks}} USING (fetch_id)
WHERE outcome = 'new'
GROUP BY ALL
