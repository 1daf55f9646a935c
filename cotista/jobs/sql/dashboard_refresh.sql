SELECT 'overview' AS tab, 'overview_kpis' AS dataset, count(*) AS row_count FROM overview_kpis
UNION ALL SELECT 'overview', 'top_funds_history', count(*) FROM top_funds_history
UNION ALL SELECT 'overview', 'top_accumulated_returns', count(*) FROM top_accumulated_returns
UNION ALL SELECT 'flows', 'monthly_flow_volumes', count(*) FROM monthly_flow_volumes
UNION ALL SELECT 'flows', 'top_net_flow_months', count(*) FROM top_net_flow_months
UNION ALL SELECT 'flows', 'fund_table', count(*) FROM gold_public_funds_monthly
UNION ALL SELECT 'investors', 'profile_ranking', count(*) FROM profile_ranking
UNION ALL SELECT 'investors', 'top_cities', count(*) FROM top_cities
UNION ALL SELECT 'macro', 'macro_panel_series', count(*) FROM gold_macro_funds_monthly
UNION ALL SELECT 'market', 'market_index_series', 2 * count(*) FROM gold_market_comparison_monthly
UNION ALL SELECT 'market', 'risk_return_ranking', count(*) FROM risk_return_ranking
UNION ALL SELECT 'market', 'gold_risk_return', count(*) FROM gold_risk_return
