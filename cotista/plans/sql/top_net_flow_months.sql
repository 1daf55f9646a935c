SELECT row_number() OVER (ORDER BY net_flow_amount DESC, month_start) AS position,
    month_start, strftime(month_start, '%m/%Y') AS mes_ano, net_flow_amount
FROM (
    SELECT month_start, sum(net_flow_amount)::DECIMAL(20, 2) AS net_flow_amount
    FROM gold_internal_flows_monthly
    GROUP BY month_start
)
QUALIFY position <= 12
