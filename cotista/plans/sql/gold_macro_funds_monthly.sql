SELECT *
FROM fact_macro_monthly
LEFT JOIN (
    SELECT month_start,
        sum(applications)::DECIMAL(20, 2) AS renda_fixa_applications,
        sum(redemptions)::DECIMAL(20, 2) AS renda_fixa_redemptions,
        sum(net_flow_amount)::DECIMAL(20, 2) AS renda_fixa_net_flow
    FROM gold_internal_flows_monthly
    WHERE fund_type = 'Renda Fixa'
    GROUP BY month_start
) USING (month_start)
LEFT JOIN (
    SELECT month_start,
        avg(monthly_return) AS avg_public_fund_return,
        avg(volatility) AS avg_public_fund_volatility,
        sum(monthly_net_flow)::DECIMAL(20, 2) AS total_public_net_flow
    FROM fact_public_fund_monthly
    GROUP BY month_start
) USING (month_start)
