WITH priced AS (
    SELECT *,
        last_value(share_value IGNORE NULLS) OVER (PARTITION BY fund_cnpj ORDER BY date, report_seq)
            AS price
    FROM typed_reports
    WHERE fund_cnpj IS NOT NULL AND date IS NOT NULL
)
SELECT * EXCLUDE (source_month, price),
    strftime(date, '%Y%m%d')::INTEGER AS date_key,
    date_trunc('month', date)::DATE AS month_start,
    (coalesce(daily_application, 0) - coalesce(daily_redemption, 0))::DECIMAL(20, 2)
        AS daily_net_flow,
    price / nullif(lag(price) OVER (PARTITION BY fund_cnpj ORDER BY date, report_seq), 0) - 1
        AS daily_return
FROM priced
