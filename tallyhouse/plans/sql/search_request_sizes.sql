SELECT id, email, date, (len(string_split(request_body, 'name')) - 1)::DOUBLE AS domain_count,
       CASE WHEN json_type(body, '$.search') = 'VARCHAR' AND json_type(listed) = 'ARRAY'
            THEN json_array_length(listed) END::BIGINT AS parsed_count
FROM (
    SELECT *, TRY_CAST(request_body AS JSON) AS body, TRY_CAST(body ->> 'search' AS JSON) AS listed
    FROM activity_logs
    WHERE subscription_type = 'free' AND contains(url, '/api/domains/search')
      AND request_body IS NOT NULL
)
