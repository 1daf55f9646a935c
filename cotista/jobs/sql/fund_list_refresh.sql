SELECT fund_cnpj,
    CASE WHEN reported IS NULL THEN 'no_reports' WHEN months_count IS NULL THEN 'unnamed'
        ELSE 'published' END AS outcome,
    coalesce(reported, 0) AS report_rows, months_count, total_net_flow, accumulated_return
FROM (
    SELECT DISTINCT cnpj_fundo AS fund_cnpj FROM fund_registry
    WHERE sit = 'EM FUNCIONAMENTO NORMAL' AND cnpj_fundo IS NOT NULL
)
LEFT JOIN (SELECT fund_cnpj, count(*) AS reported FROM silver_cvm_fund_daily GROUP BY ALL)
    USING (fund_cnpj)
LEFT JOIN gold_risk_return USING (fund_cnpj)
