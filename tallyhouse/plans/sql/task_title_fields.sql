WITH matched AS (
    SELECT fetch_id, name, '[\s\p{Z}\x{85}]' AS blank,
           regexp_extract(name, replace(
               '^(?:ACTION REQUIRED!\s*)?(\d+),\s*([^,]+),\s*([^,]+),\s*\$?([\d.]+),\s*(.+?)"?\n?$',
               '\s', '[\s\p{Z}\x{85}]'), ['number', 'type', 'domain', 'amount', 'email']) AS one,
           regexp_extract(name, replace(
               '^ID\s*(\d+),?\s*([^,$]+),?\s*\$?([\d.]+),?\s*(.+?)"?\n?$',
               '\s', '[\s\p{Z}\x{85}]'), ['number', 'domain', 'amount', 'email']) AS two
    FROM task_payloads
), formed AS (
    SELECT *, CASE WHEN one.number <> '' AND one.amount NOT LIKE '%.%.%' THEN 1
                   WHEN two.number <> '' AND two.amount NOT LIKE '%.%.%' THEN 2
                   ELSE 3 END AS parse_form
    FROM matched
), captured AS (
    SELECT fetch_id, parse_form, [
        regexp_replace(part, '^' || blank || '+|' || blank || '+$', '', 'g')
        FOR part IN CASE parse_form
            WHEN 1 THEN [one.number, one.type, one.domain, one.amount, one.email]
            WHEN 2 THEN [two.number, NULL, two.domain, two.amount, two.email]
            ELSE [nullif(regexp_extract(name, replace(pattern, '\s', blank), 1), '')
                  FOR pattern IN [
                '^(?:ACTION REQUIRED!\s*)?(?:ID\s*)?(\d+)',
                NULL,
                '([a-zA-Z0-9][-a-zA-Z0-9]*\.[a-zA-Z]{2,}(?:\.[a-zA-Z]{2,})?)',
                '(\d+\.?\d*)',
                '([a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,})']]
            END] AS parts
    FROM formed
)
SELECT fetch_id, parse_form, TRY_CAST(parts[1] AS BIGINT) AS order_number, parts[2] AS order_type,
       parts[3] AS domain, TRY_CAST(nullif(parts[4], '.') AS DECIMAL(10, 2)) AS amount_usd,
       rtrim(parts[5], '"') AS customer_email
FROM captured
