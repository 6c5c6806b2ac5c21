WITH docs AS (
    SELECT *, count(*) OVER (PARTITION BY collection) AS collection_documents
    FROM {{parsed_documents}}
), fields AS (
    SELECT *, unnest(list_distinct(json_keys(doc) || ['_id'])) AS field FROM docs
)
SELECT collection, field,
       CASE if(field = '_id', 'VARCHAR', json_type(doc, '$."' || field || '"'))
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS documents, collection_documents
FROM fields
GROUP BY ALL
