SELECT fund_cnpj, date, * EXCLUDE (fund_cnpj, date)
FROM typed_reports
WHERE fund_cnpj IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fund_cnpj, date ORDER BY report_seq DESC) = 1
