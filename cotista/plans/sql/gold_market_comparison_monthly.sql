WITH grown AS (
    SELECT *,
        product(1 + coalesce(monthly_return, 0)) OVER (PARTITION BY ticker ORDER BY month_start)
            AS growth
    FROM fact_market_monthly
)
SELECT month_start,
    asset.monthly_return AS asset_return,
    market.monthly_return AS benchmark_return,
    asset.monthly_return - market.monthly_return AS asset_minus_benchmark_return,
    round_even(100 * asset.growth, 6) AS asset_index_base_100,
    round_even(100 * market.growth, 6) AS benchmark_index_base_100
FROM (SELECT DISTINCT month_start FROM grown)
LEFT JOIN (SELECT * FROM grown WHERE ticker = 'ZQRI11.SA') AS asset USING (month_start)
LEFT JOIN (SELECT * FROM grown WHERE ticker = '^ZQBX') AS market USING (month_start)
