SELECT fund_cnpj, month_start,
    count(monthly_return) OVER past_year AS months_count,
    CASE WHEN months_count = 12 THEN product(1 + monthly_return) OVER past_year - 1 END
        AS return_12m,
    CASE WHEN months_count = 12 THEN stddev_samp(monthly_return) OVER past_year END
        AS volatility_12m,
    (sum(monthly_net_flow) OVER past_year)::DECIMAL(20, 2) AS net_flow_12m
FROM fact_public_fund_monthly
WINDOW past_year AS (PARTITION BY fund_cnpj ORDER BY month_start RANGE INTERVAL 11 MONTHS PRECEDING)
