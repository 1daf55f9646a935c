SELECT
    row_number() OVER (ORDER BY sum(application_amount) DESC, state NULLS LAST, city NULLS LAST)
        AS position,
    city, state,
    sum(application_amount)::DECIMAL(20, 2) AS applications,
    sum(net_flow_amount)::DECIMAL(20, 2) AS net_flow
FROM usable_transactions
JOIN dim_customer USING (customer_id)
GROUP BY city, state
