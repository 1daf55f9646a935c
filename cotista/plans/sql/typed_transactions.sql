-- Every ledger row with its date and amount typed; invalid ones are null.
SELECT * REPLACE (
    try_cast(regexp_extract(transaction_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
        AS transaction_date,
    try_cast(
        replace(regexp_extract(amount, '^ *([+-]?\d+([.,]\d+)?) *$', 1), ',', '.') AS DECIMAL(20, 2)
    ) AS amount
)
FROM internal_transactions
