SELECT fund_cnpj, month_start,
    last(net_worth ORDER BY date, report_seq) FILTER (net_worth IS NOT NULL) AS net_worth,
    coalesce(sum(daily_application), 0)::DECIMAL(20, 2) AS monthly_application,
    coalesce(sum(daily_redemption), 0)::DECIMAL(20, 2) AS monthly_redemption,
    sum(daily_net_flow)::DECIMAL(20, 2) AS monthly_net_flow,
    last(quota_holders ORDER BY date, report_seq) FILTER (quota_holders IS NOT NULL)
        AS quota_holders,
    product(1 + daily_return ORDER BY date, report_seq) - 1 AS monthly_return,
    stddev_samp(daily_return) AS volatility,
    public_fund_name
FROM silver_cvm_fund_daily
JOIN registered_names USING (fund_cnpj)
WHERE problem IS NULL
GROUP BY fund_cnpj, month_start, public_fund_name
