SELECT id, nullif(doc ->> 'projectId', '') AS project_id
FROM {{parsed_documents}}
WHERE collection = 'projectCompletedOrders'
