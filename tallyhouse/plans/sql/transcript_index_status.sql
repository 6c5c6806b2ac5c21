SELECT max(synced_at) AS last_sync, count(*) AS synced, count(*) AS embedded, 0::BIGINT AS pending,
       (SELECT count(*) FROM {{transcript_chunks}}) AS chunks, max(1536) AS vector_size
FROM {{transcript_sync}}
