WITH texts AS (
    SELECT doc_id, text, string_split(nullif(text, ''), chr(10)) AS lines FROM documents
),
lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts
),
trimmed AS (
    SELECT doc_id, place, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM lines
),
runs AS (
    SELECT doc_id, place, content, lead(content, 1) OVER own AS second,
           lead(content, 2) OVER own AS third, lead(place, 2) OVER own AS last_place
    FROM trimmed
    WHERE content <> ''
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, place AS first_place, last_place
    FROM runs
    WHERE third IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content, second, third ORDER BY doc_id, place) > 1
    UNION ALL
    SELECT doc_id, place, place
    FROM runs
    WHERE length(content) >= 12
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
),
deleted AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_place, last_place)) AS place, true AS goes
    FROM repeats
),
cleaned AS (
    SELECT
        doc_id,
        count(*) AS n_lines,
        count(goes) AS n_removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '') AS kept
    FROM lines LEFT JOIN deleted USING (doc_id, place)
    GROUP BY doc_id
)
SELECT
    doc_id,
    coalesce(n_lines, 0) AS n_lines,
    coalesce(n_removed_lines, 0) AS n_removed_lines,
    coalesce(kept, text) AS text
FROM texts LEFT JOIN cleaned USING (doc_id)
