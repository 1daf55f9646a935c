SELECT fund_type,
    row_number() OVER (
        PARTITION BY fund_type ORDER BY sum(application_amount) DESC, investor_profile NULLS LAST
    ) AS position,
    investor_profile,
    sum(application_amount)::DECIMAL(20, 2) AS applications
FROM usable_transactions
JOIN dim_fund USING (fund_key)
JOIN dim_customer USING (customer_id)
GROUP BY fund_type, investor_profile
