WITH usable AS (
    SELECT * FROM typed_reports WHERE fund_cnpj IS NOT NULL AND net_worth IS NOT NULL
)
SELECT row_number() OVER (ORDER BY max(net_worth) DESC, fund_cnpj) AS position,
    fund_cnpj, max(net_worth) AS peak_net_worth, source_month
FROM usable
WHERE source_month = (SELECT max(source_month) FROM usable)
GROUP BY fund_cnpj, source_month
QUALIFY position <= 80
