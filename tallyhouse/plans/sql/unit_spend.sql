WITH spent AS (
    SELECT doc ->> 'userId' AS payer, doc ->> 'actionType' AS action_type,
           TRY_CAST(doc ->> 'amount' AS INT) AS amount
    FROM {{parsed_documents}}
    WHERE collection = 'internalPayments' AND (doc ->> 'status') = 'PAID'
)
SELECT id AS user_id, action_type, email, count(payer) AS payments,
       coalesce(sum(amount), 0)::BIGINT AS units,
       (sum(units) OVER (PARTITION BY id))::BIGINT AS total_units, balance,
       balance + total_units AS implied_starting_balance
FROM {{users}} LEFT JOIN spent ON payer = id
GROUP BY id, action_type, email, balance
