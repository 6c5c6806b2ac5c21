-- HMAC spelled out: the sample key, padded to a block, is masked for the inner and outer hash.
WITH masks AS (
    SELECT [unhex(array_to_string(
                [printf('%02x', xor(if(i <= 16, ord('example-test-key'[i]), 0), mask))
                 FOR i IN range(1, 65)], ''))
            FOR mask IN [54, 92]] AS pads
), signed AS (
    SELECT *, (SELECT pads FROM masks) AS pads,
           encode(webhook_id || '.' || webhook_timestamp || '.' || try(decode(payload))) AS message
    FROM webhook_deliveries
)
SELECT delivery_id, webhook_id,
       coalesce(list_contains(
           string_split(signature, ' '),
           'v1,' || base64(unhex(sha256(pads[2] || unhex(sha256(pads[1] || message)))))
       ), false) AS is_valid
FROM signed
