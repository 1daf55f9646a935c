SELECT month_start, fund_type,
    sum(application_amount)::DECIMAL(20, 2) AS applications,
    sum(redemption_amount)::DECIMAL(20, 2) AS redemptions,
    (applications - redemptions)::DECIMAL(20, 2) AS net_flow
FROM usable_transactions
JOIN dim_fund USING (fund_key)
WHERE year(month_start) BETWEEN 2021 AND 2026
GROUP BY month_start, fund_type
