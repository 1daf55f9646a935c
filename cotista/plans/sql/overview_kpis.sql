WITH amounts AS (
    SELECT 'net_worth' AS kpi, sum(latest) AS amount
    FROM (
        SELECT last(net_worth ORDER BY month_start) AS latest
        FROM gold_public_funds_monthly
        GROUP BY fund_cnpj
    )
    UNION ALL SELECT 'applications', sum(applications) FROM gold_internal_flows_monthly
    UNION ALL SELECT 'redemptions', sum(redemptions) FROM gold_internal_flows_monthly
    UNION ALL SELECT 'net_flow_amount', sum(net_flow_amount) FROM gold_internal_flows_monthly
), scaled AS (
    SELECT kpi, coalesce(amount, 0)::DOUBLE AS value,
        len(list_filter([1e3, 1e6, 1e9, 1e12], lambda size: abs(amount) >= size)) AS power
    FROM amounts
)
SELECT kpi, value,
    translate(format('R$ {:,.2f}', value / 1000 ** power), ',.', '.,')
        || ['', ' mil', ' mi', ' bi', ' tri'][power + 1] AS short_text,
    translate(format('R$ {:,.2f}', value), ',.', '.,') AS full_text
FROM scaled
UNION ALL
SELECT 'avg_monthly_return', avg(monthly_return) AS mean,
    replace(format('{:.2f}%', coalesce(mean, 0) * 100), '.', ',') AS text, text
FROM gold_public_funds_monthly
