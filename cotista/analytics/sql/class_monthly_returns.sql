WITH months AS (
    SELECT now.*, public_fund_class,
        CASE WHEN before.net_worth > 0 AND now.monthly_return IS NOT NULL THEN before.net_worth END
            AS weight,
        row_number() OVER (
            PARTITION BY public_fund_class, now.month_start ORDER BY now.net_worth DESC NULLS LAST
        ) AS place
    FROM fact_public_fund_monthly AS now
    JOIN silver_cvm_registry AS registry ON registry.fund_cnpj = now.fund_cnpj
    LEFT JOIN fact_public_fund_monthly AS before
        ON before.fund_cnpj = now.fund_cnpj
        AND before.month_start = now.month_start - INTERVAL 1 MONTH
    WHERE public_fund_class IS NOT NULL
)
SELECT public_fund_class, month_start,
    count(*) AS fund_count,
    coalesce(sum(net_worth), 0)::DECIMAL(20, 2) AS net_worth,
    sum(monthly_net_flow)::DECIMAL(20, 2) AS net_flow,
    sum(weight * monthly_return) / sum(weight) AS weighted_return,
    sum(net_worth) FILTER (net_worth > 0 AND place <= 5) / sum(net_worth) FILTER (net_worth > 0)
        AS top_five_share
FROM months
GROUP BY public_fund_class, month_start
