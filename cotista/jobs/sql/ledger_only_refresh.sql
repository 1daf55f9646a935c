SELECT 'silver' AS layer, 'silver_internal_customers' AS table_name, count(*) AS row_count,
    NULL::DECIMAL(20, 2) AS net_flow_total
FROM dim_customer
UNION ALL SELECT 'silver', 'silver_internal_accounts', count(*), NULL FROM silver_internal_accounts
UNION ALL SELECT 'silver', 'silver_internal_funds', count(*), NULL FROM internal_funds
UNION ALL
SELECT 'silver', 'silver_internal_transactions', count(*), NULL FROM silver_internal_transactions
UNION ALL SELECT 'gold', 'dim_date', count(*), NULL FROM dim_date
UNION ALL SELECT 'gold', 'dim_customer', count(*), NULL FROM dim_customer
UNION ALL SELECT 'gold', 'dim_fund', count(*), NULL FROM dim_fund
UNION ALL
SELECT 'gold', 'fact_transactions', count(*), sum(net_flow_amount)::DECIMAL(20, 2)
FROM fact_transactions
UNION ALL
SELECT 'gold', 'gold_internal_flows_monthly', count(*), sum(net_flow_amount)::DECIMAL(20, 2)
FROM gold_internal_flows_monthly
UNION ALL
SELECT 'gold', 'gold_investor_profile_fund_type', count(*), sum(net_flow_amount)::DECIMAL(20, 2)
FROM gold_investor_profile_fund_type
UNION ALL
SELECT 'gold', 'gold_city_investment', count(*), sum(net_flow_amount)::DECIMAL(20, 2)
FROM gold_city_investment
