WITH months AS (
    SELECT customer_id, fund_key, month_start,
        sum(net_flow_amount)::DECIMAL(20, 2) AS net_flow_amount
    FROM usable_transactions
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, fund_key, month_start
)
SELECT *,
    (sum(net_flow_amount) OVER by_product)::DECIMAL(20, 2) AS net_invested,
    (sum(net_flow_amount) OVER by_customer)::DECIMAL(20, 2) AS customer_net_invested
FROM months
WINDOW by_product AS (PARTITION BY customer_id, fund_key ORDER BY month_start),
    by_customer AS (PARTITION BY customer_id ORDER BY month_start)
