SELECT id, nullif(doc ->> 'userId', '') AS user_id, doc ->> 'name' AS name,
       doc ->> 'domain' AS domain, TRY_CAST(doc ->> 'createdAt' AS TIMESTAMP) AS created_at
FROM {{parsed_documents}}
WHERE collection = 'projects'
