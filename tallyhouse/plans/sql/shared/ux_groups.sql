-- One row per metric group of every user-experience payload.
SELECT payload_id, site, snapshot_time, place, item ->> 'metricName' AS metric,
       json_extract(item, '$.information[*]') AS entries
FROM (
    SELECT *, unnest(listed) AS item, generate_subscripts(listed, 1) AS place
    FROM (
        SELECT payload_id, site, fetched_at AS snapshot_time,
               json_extract(TRY_CAST(body AS JSON), '$[*]') AS listed
        FROM report_payloads
        WHERE report = 'ux'
    )
)
