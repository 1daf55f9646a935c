-- Ledger rows with a date and a product, and everything that follows from their own values.
SELECT * REPLACE (coalesce(amount, 0) AS amount),
    strftime(transaction_date, '%Y%m%d')::INTEGER AS date_key,
    date_trunc('month', transaction_date)::DATE AS month_start,
    CASE WHEN transaction_type = 'Aplicacao' THEN coalesce(amount, 0) ELSE 0 END
        AS application_amount,
    CASE WHEN transaction_type = 'Resgate' THEN coalesce(amount, 0) ELSE 0 END AS redemption_amount,
    (application_amount - redemption_amount)::DECIMAL(20, 2) AS net_flow_amount
FROM typed_transactions
WHERE transaction_date IS NOT NULL AND fund_key IS NOT NULL
