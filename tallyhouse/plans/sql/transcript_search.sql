WITH chunks AS {{transcript_chunks}}
SELECT * FROM {{chunk_hits}}
