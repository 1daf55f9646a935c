SELECT month::DATE AS month_start,
    count(report_seq) AS row_count,
    count(DISTINCT cnpj_fundo) AS fund_count,
    CASE WHEN row_count > 0 THEN 'present' WHEN year(month) = 2026 THEN 'pending' ELSE 'missing' END
        AS status
FROM generate_series(DATE '2021-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) AS months(month)
LEFT JOIN fund_daily_reports ON date_trunc('month', source_month) = month
GROUP BY month
