SELECT id, nullif(doc ->> 'projectId', '') AS project_id, doc ->> 'status' AS status
FROM {{parsed_documents}}
WHERE collection = 'projectProspects'
