SELECT state, city,
    sum(application_amount)::DECIMAL(20, 2) AS applications,
    sum(redemption_amount)::DECIMAL(20, 2) AS redemptions,
    sum(net_flow_amount)::DECIMAL(20, 2) AS net_flow_amount,
    count(DISTINCT customer_id) AS investor_count,
    count(*) AS transaction_count
FROM fact_transactions
JOIN dim_customer USING (customer_id)
WHERE state IS NOT NULL AND city IS NOT NULL
GROUP BY state, city
