SELECT days.fund_cnpj,
    CASE WHEN names.fund_cnpj IS NULL THEN 'not_registered' ELSE problem END AS reason,
    count(*) AS report_rows,
    last(net_worth ORDER BY date, report_seq) FILTER (net_worth IS NOT NULL) AS last_net_worth
FROM silver_cvm_fund_daily AS days
LEFT JOIN registered_names AS names ON names.fund_cnpj = days.fund_cnpj
WHERE reason IS NOT NULL
GROUP BY days.fund_cnpj, reason
