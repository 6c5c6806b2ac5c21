WITH bodies AS (
    SELECT DISTINCT id, email, timestamp, TRY_CAST(request_body AS JSON) AS body
    FROM activity_logs
    WHERE contains(url, '/api/domains/search')
), elements AS (
    SELECT *, unnest(json_extract(TRY_CAST(body ->> '$.search' AS JSON), '$[*]')) AS element
    FROM bodies
    WHERE json_type(body, '$.search') = 'VARCHAR'
), pasted AS (
    SELECT id, email, timestamp, lower(trim(element ->> '$.name', ' ')) AS domain,
           CASE WHEN json_type(element, '$.price') = 'VARCHAR'
                 AND (element ->> '$.price') SIMILAR TO '\$?[0-9]+(\.[0-9]+)?'
                THEN ltrim(element ->> '$.price', '$')::DOUBLE END AS quote
    FROM elements
    WHERE json_type(element, '$.name') = 'VARCHAR'
)
SELECT domain, count(*) AS entries, count(DISTINCT id) AS searches, count(DISTINCT email) AS users,
       count(quote) AS quotes, min(quote) AS min_quote, median(quote) AS median_quote,
       max(quote) AS max_quote, max(timestamp) AS last_searched_at
FROM pasted
WHERE domain <> ''
GROUP BY domain
