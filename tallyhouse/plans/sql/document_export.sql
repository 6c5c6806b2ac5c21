WITH fields AS (
    SELECT *, unnest(list_distinct(json_keys(doc) || ['_id'])) AS field FROM {{parsed_documents}}
)
SELECT unnest(['csv', 'json']) AS format, collection, field,
       row_number() OVER (PARTITION BY collection ORDER BY field <> '_id', field)::INT AS position,
       max(count(*)) OVER (PARTITION BY collection) AS records,
       count(*) FILTER (if(field = '_id', id, doc ->> ('$."' || field || '"')) <> '') AS filled
FROM fields
GROUP BY collection, field
