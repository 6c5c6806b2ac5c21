-- Task fetches replayed one by one against the stored version.
WITH RECURSIVE numbered AS (
    SELECT id, fetch_id, TRY_CAST(date_updated AS BIGINT) AS version,
           row_number() OVER (PARTITION BY id ORDER BY fetch_id) AS n
    FROM task_payloads
), replay AS (
    SELECT id, fetch_id, n, version AS stored, 'new' AS outcome FROM numbered WHERE n = 1
    UNION ALL
    SELECT f.id, f.fetch_id, f.n,
           CASE WHEN r.stored >= f.version THEN r.stored ELSE f.version END,
           CASE WHEN r.stored >= f.version THEN 'unchanged' ELSE 'updated' END
    FROM replay r JOIN numbered f ON f.id = r.id AND f.n = r.n + 1
)
SELECT p.*, outcome FROM task_payloads p JOIN replay USING (fetch_id)
