-- Every daily report with its values typed; invalid ones are null.
WITH checked AS (
    SELECT report_seq, source_month, cnpj_fundo,
        regexp_extract(dt_comptc, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS dt_comptc,
        replace(regexp_extract(COLUMNS('vl_.*|.*_dia'), '^ *([+-]?\d+([.,]\d+)?) *$', 1), ',', '.'),
        regexp_extract(nr_cotst, '^ *([+-]?\d+)([.,]0+)? *$', 1) AS nr_cotst
    FROM fund_daily_reports
)
SELECT report_seq, source_month, cnpj_fundo AS fund_cnpj,
    try_cast(dt_comptc AS DATE) AS date,
    try_cast(vl_total AS DECIMAL(20, 2)) AS total_assets,
    try_cast(vl_quota AS DOUBLE) AS share_value,
    try_cast(vl_patrim_liq AS DECIMAL(20, 2)) AS net_worth,
    try_cast(captc_dia AS DECIMAL(20, 2)) AS daily_application,
    try_cast(resg_dia AS DECIMAL(20, 2)) AS daily_redemption,
    try_cast(nr_cotst AS BIGINT) AS quota_holders
FROM checked
