SELECT row_number() OVER (ORDER BY accumulated_return DESC, fund_cnpj) AS position, *
FROM (
    SELECT fund_cnpj, public_fund_name,
        product(1 + monthly_return ORDER BY month_start) - 1 AS accumulated_return
    FROM fact_public_fund_monthly
    WHERE monthly_return > -1
    GROUP BY fund_cnpj, public_fund_name
)
