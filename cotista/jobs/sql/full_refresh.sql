SELECT * FROM ledger_only_refresh
UNION ALL
SELECT 'silver', 'silver_cvm_fund_daily', count(*), sum(daily_net_flow)::DECIMAL(20, 2)
FROM silver_cvm_fund_daily
UNION ALL SELECT 'silver', 'silver_cvm_registry', count(*), NULL FROM silver_cvm_registry
UNION ALL SELECT 'silver', 'silver_macro_daily', count(*), NULL FROM silver_macro_daily
UNION ALL SELECT 'silver', 'silver_market_daily', count(*), NULL FROM silver_market_daily
UNION ALL
SELECT 'gold', 'fact_public_fund_monthly', count(*), sum(monthly_net_flow)::DECIMAL(20, 2)
FROM fact_public_fund_monthly
UNION ALL SELECT 'gold', 'fact_macro_monthly', count(*), NULL FROM fact_macro_monthly
UNION ALL SELECT 'gold', 'fact_market_monthly', count(*), NULL FROM fact_market_monthly
UNION ALL
SELECT 'gold', 'gold_public_funds_monthly', count(*), sum(monthly_net_flow)::DECIMAL(20, 2)
FROM gold_public_funds_monthly
UNION ALL
SELECT 'gold', 'gold_risk_return', count(*), sum(total_net_flow)::DECIMAL(20, 2)
FROM gold_risk_return
UNION ALL
SELECT 'gold', 'gold_macro_funds_monthly', count(*), sum(total_public_net_flow)::DECIMAL(20, 2)
FROM gold_macro_funds_monthly
UNION ALL
SELECT 'gold', 'gold_market_comparison_monthly', count(*), NULL FROM gold_market_comparison_monthly
