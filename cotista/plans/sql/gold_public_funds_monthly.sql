WITH grown AS (
    SELECT *,
        product(1 + coalesce(monthly_return, 0)) OVER (PARTITION BY fund_cnpj ORDER BY month_start)
            AS growth
    FROM fact_public_fund_monthly
)
SELECT * EXCLUDE (growth),
    round_even(100 * growth, 6) AS return_index_base_100,
    return_index_base_100 / 100 - 1 AS accumulated_return
FROM grown
