WITH judged AS (
    SELECT *, fund_cnpj IS NOT NULL AND date IS NOT NULL AS accepted,
        row_number() OVER (PARTITION BY fund_cnpj, date ORDER BY report_seq) AS delivery
    FROM typed_reports
)
SELECT source_month,
    count(*) AS row_count,
    count(*) FILTER (NOT accepted) AS rejected_rows,
    count(*) FILTER (accepted AND share_value IS NULL) AS no_share_value,
    count(*) FILTER (accepted AND net_worth IS NULL) AS no_net_worth,
    count(*) FILTER (accepted AND date < source_month) AS late_rows,
    count(*) FILTER (accepted AND delivery > 1) AS repeated_days
FROM judged
GROUP BY source_month
