-- One row per element of a reporting service's answer.
SELECT * EXCLUDE (listed), unnest(listed) AS entry, generate_subscripts(listed, 1) AS place
FROM (
    SELECT * EXCLUDE (body), json_extract(TRY_CAST(body AS JSON), '$.rows[*]') AS listed
    FROM report_payloads
)
