SELECT transaction_id, date_key, customer_id, account_id, fund_key, transaction_type, amount,
    application_amount, redemption_amount, net_flow_amount
FROM usable_transactions
