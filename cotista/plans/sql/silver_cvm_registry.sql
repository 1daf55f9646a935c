SELECT cnpj_fundo AS fund_cnpj, denom_social AS public_fund_name, sit AS status,
    classe AS public_fund_class,
    try_cast(regexp_extract(dt_reg, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS registry_date,
    try_cast(regexp_extract(dt_const, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS constitution_date,
    try_cast(regexp_extract(dt_cancel, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS cancel_date
FROM fund_registry
WHERE cnpj_fundo IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cnpj_fundo ORDER BY registry_seq) = 1
