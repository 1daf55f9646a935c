SELECT transaction_id, account_id, customer_id, fund_key, transaction_date, transaction_type, amount
FROM usable_transactions
