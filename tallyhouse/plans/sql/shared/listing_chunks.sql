WITH split AS (
    -- A blank line is added, so that every paragraph ends with one.
    SELECT fetch_id,
           string_split(regexp_replace(content, '[\s\p{Z}]+$', ''), E'\n') || [''] AS lines
    FROM {{rendered_listings}}
), numbered AS (
    SELECT fetch_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS n FROM split
), placed AS (
    SELECT *, min(n) FILTER (line SIMILAR TO '[\s\p{Z}]*')
                  OVER (PARTITION BY fetch_id ORDER BY n DESC) AS paragraph_end,
           arg_max(line, n) FILTER (line LIKE 'MEETING:%') OVER so_far AS meeting,
           arg_max(line, n) FILTER (line LIKE 'DATE:%') OVER so_far AS date
    FROM numbered
    WINDOW so_far AS (PARTITION BY fetch_id ORDER BY n)
), pieces AS (
    SELECT fetch_id, string_agg(line, E'\n' ORDER BY n) AS text, count(*)::INT AS line_count,
           if(line_count = 15, max(n), paragraph_end) AS n
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY fetch_id, paragraph_end ORDER BY n) - 1)
                  // 15 AS piece
        FROM placed
        WHERE starts_with(line, '[')
    )
    GROUP BY fetch_id, paragraph_end, piece
)
SELECT fetch_id, row_number() OVER (PARTITION BY fetch_id ORDER BY n)::INT AS chunk_no,
       text, line_count,
       regexp_replace(replace(meeting, 'MEETING:', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')
           AS meeting,
       regexp_replace(replace(date, 'DATE:', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS date
FROM pieces JOIN placed USING (fetch_id, n)
