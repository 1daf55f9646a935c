SELECT fund_cnpj, month_start, public_fund_name, net_worth
FROM fact_public_fund_monthly
WHERE public_fund_name IN (
    SELECT public_fund_name
    FROM fact_public_fund_monthly
    QUALIFY month_start = max(month_start) OVER (PARTITION BY fund_cnpj)
    ORDER BY net_worth DESC NULLS LAST, fund_cnpj
    LIMIT 8
)
