SELECT month_start,
    row_number() OVER (PARTITION BY month_start ORDER BY net_worth DESC NULLS LAST, fund_cnpj)
        AS position,
    fund_cnpj, public_fund_name, net_worth
FROM fact_public_fund_monthly
