SELECT unnest(['parquet', 'csv', 'json']) AS format, id, nullif(email, '') AS email, url,
       nullif(query_params, '') AS query_params
FROM activity_logs
WHERE starts_with(url, '/api/domains/list')
