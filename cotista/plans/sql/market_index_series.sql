SELECT month_start,
    unnest(['asset_index_base_100', 'benchmark_index_base_100']) AS indice,
    unnest([asset_index_base_100, benchmark_index_base_100]) AS valor
FROM gold_market_comparison_monthly
WHERE month_start BETWEEN DATE '2021-03-15' AND DATE '2026-11-01'
