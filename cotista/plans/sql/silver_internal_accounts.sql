SELECT account_id, customer_id,
    try_cast(regexp_extract(account_open_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
        AS account_open_date,
    channel
FROM internal_accounts
