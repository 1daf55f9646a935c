WITH scaled AS (
    SELECT fund_cnpj, month_start, coalesce(monthly_return, 0) AS rate,
        coalesce(net_worth, 0)::DOUBLE AS worth,
        monthly_net_flow::DOUBLE AS flow,
        len(list_filter([1e3, 1e6, 1e9, 1e12], lambda size: abs(net_worth) >= size)) AS worth_power,
        len(list_filter([1e3, 1e6, 1e9, 1e12], lambda size: abs(monthly_net_flow) >= size))
            AS flow_power
    FROM fact_public_fund_monthly
)
SELECT fund_cnpj, month_start,
    translate(format('R$ {:,.2f}', worth), ',.', '.,') AS net_worth_text,
    translate(format('R$ {:,.2f}', worth / 1000 ** worth_power), ',.', '.,')
        || ['', ' mil', ' mi', ' bi', ' tri'][worth_power + 1] AS net_worth_short,
    translate(format('R$ {:,.2f}', flow), ',.', '.,') AS net_flow_text,
    translate(format('R$ {:,.2f}', flow / 1000 ** flow_power), ',.', '.,')
        || ['', ' mil', ' mi', ' bi', ' tri'][flow_power + 1] AS net_flow_short,
    replace(format('{:.2f}%', rate * 100), '.', ',') AS return_text
FROM scaled
