-- Documents, with an empty object in place of anything that is no JSON object.
SELECT doc_id AS id, collection,
       CASE WHEN json_type(TRY_CAST(doc AS JSON)) = 'OBJECT' THEN doc ELSE '{}' END::JSON AS doc
FROM app_documents
