WITH subscriptions AS (
    SELECT *,
        CASE investor_profile
            WHEN 'Conservador' THEN risk_bucket <> 'Baixo'
            WHEN 'Moderado' THEN risk_bucket = 'Alto'
            WHEN 'Arrojado' THEN false
        END AS unsuitable
    FROM usable_transactions
    JOIN dim_fund USING (fund_key)
    JOIN dim_customer USING (customer_id)
    WHERE transaction_type = 'Aplicacao' AND risk_bucket IN ('Baixo', 'Medio', 'Medio-alto', 'Alto')
)
SELECT investor_profile, year(transaction_date)::INTEGER AS year,
    count(DISTINCT customer_id) AS investor_count,
    count(DISTINCT customer_id) FILTER (unsuitable) AS exposed_investors,
    sum(amount)::DECIMAL(20, 2) AS applications,
    coalesce(sum(amount) FILTER (unsuitable), 0)::DECIMAL(20, 2) AS unsuitable_applications
FROM subscriptions
WHERE unsuitable IS NOT NULL
GROUP BY ALL
