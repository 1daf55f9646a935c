SELECT customer_id,
    nullif(customer_name, '') AS customer_name,
    nullif(investor_profile, '') AS investor_profile,
    nullif(city, '') AS city,
    nullif(state, '') AS state,
    birth_date, signup_date,
    count(transaction_id) AS transaction_count,
    coalesce(sum(net_flow_amount), 0)::DECIMAL(20, 2) AS net_flow_amount
FROM dim_customer
LEFT JOIN fact_transactions USING (customer_id)
GROUP BY ALL
