SELECT coalesce(min(month_start), DATE '2026-12-15') AS first_month,
    coalesce(max(month_start), DATE '2026-12-15') AS last_month
FROM (
    SELECT month_start FROM gold_public_funds_monthly
    UNION ALL SELECT month_start FROM gold_internal_flows_monthly
    UNION ALL SELECT month_start FROM gold_macro_funds_monthly
    UNION ALL SELECT month_start FROM gold_market_comparison_monthly
)
