SELECT fetched_at, count(*) AS listed, count(*) FILTER (outcome = 'new') AS new_recordings,
       count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'empty') AS no_transcript,
       count(*) FILTER (outcome = 'error') AS errors,
       (sum(new_recordings) OVER (ORDER BY fetched_at))::BIGINT AS ledger_total
FROM {{judged_listings}}
GROUP BY fetched_at
