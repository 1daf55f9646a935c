SELECT month_start, year(month_start)::INTEGER AS year, month(month_start)::INTEGER AS month,
    fund_key, fund_name, fund_type,
    sum(application_amount)::DECIMAL(20, 2) AS applications,
    sum(redemption_amount)::DECIMAL(20, 2) AS redemptions,
    sum(net_flow_amount)::DECIMAL(20, 2) AS net_flow_amount,
    count(*) AS transaction_count
FROM usable_transactions
JOIN dim_fund USING (fund_key)
WHERE year(month_start) BETWEEN 2021 AND 2026 AND fund_name IS NOT NULL AND fund_type IS NOT NULL
GROUP BY month_start, fund_key, fund_name, fund_type
