WITH traced AS (
    SELECT t.net_flow_amount,
        CASE
            WHEN year(t.transaction_date) NOT BETWEEN 2021 AND 2026 THEN 'outside_calendar'
            WHEN f.fund_key IS NULL THEN 'unknown_fund'
            WHEN f.fund_name IS NULL OR f.fund_type IS NULL THEN 'null_label'
            ELSE 'included'
        END AS gold_internal_flows_monthly,
        CASE
            WHEN f.fund_key IS NULL THEN 'unknown_fund'
            WHEN c.customer_id IS NULL THEN 'unknown_customer'
            WHEN f.fund_type IS NULL OR c.investor_profile IS NULL THEN 'null_label'
            ELSE 'included'
        END AS gold_investor_profile_fund_type,
        CASE
            WHEN c.customer_id IS NULL THEN 'unknown_customer'
            WHEN c.state IS NULL OR c.city IS NULL THEN 'null_label'
            ELSE 'included'
        END AS gold_city_investment
    FROM usable_transactions AS t
    LEFT JOIN dim_fund AS f ON f.fund_key = t.fund_key
    LEFT JOIN dim_customer AS c ON c.customer_id = t.customer_id
)
SELECT mart, outcome, count(*) AS transaction_count,
    sum(net_flow_amount)::DECIMAL(20, 2) AS net_flow_amount
FROM (UNPIVOT traced ON COLUMNS('^gold_') INTO NAME mart VALUE outcome)
GROUP BY mart, outcome
