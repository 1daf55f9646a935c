WITH marts AS (
    SELECT 'gold_public_funds_monthly' AS mart, 'public' AS needs, count(*) AS size
    FROM gold_public_funds_monthly
    UNION ALL SELECT 'gold_risk_return', 'public', count(*) FROM gold_risk_return
    UNION ALL
    SELECT 'gold_internal_flows_monthly', 'ledger', count(*) FROM gold_internal_flows_monthly
    UNION ALL
    SELECT 'gold_investor_profile_fund_type', 'ledger', count(*)
    FROM gold_investor_profile_fund_type
    UNION ALL SELECT 'gold_city_investment', 'ledger', count(*) FROM gold_city_investment
    UNION ALL SELECT 'gold_macro_funds_monthly', 'macro', count(*) FROM gold_macro_funds_monthly
    UNION ALL
    SELECT 'gold_market_comparison_monthly', 'market', count(*) FROM gold_market_comparison_monthly
), losses AS (
    SELECT *, unnest([
        {missing_table: 'dim_date', part: 'ledger'},
        {missing_table: 'dim_customer', part: 'ledger'},
        {missing_table: 'dim_fund', part: 'ledger'},
        {missing_table: 'fact_transactions', part: 'ledger'},
        {missing_table: 'fact_public_fund_monthly', part: 'public'},
        {missing_table: 'fact_macro_monthly', part: 'macro'},
        {missing_table: 'fact_market_monthly', part: 'market'}
    ], recursive := true)
    FROM marts
)
SELECT missing_table, mart, part <> needs AS built, CASE WHEN built THEN size END AS row_count
FROM losses
