SELECT id, doc ->> 'email' AS email, TRY_CAST(doc ->> 'balance' AS DOUBLE) AS balance
FROM {{parsed_documents}}
WHERE collection = 'users'
