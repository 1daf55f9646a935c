WITH labelled AS (
    SELECT t.*, year(transaction_date)::INTEGER AS year, fund_type, investor_profile, channel
    FROM usable_transactions AS t
    LEFT JOIN dim_fund AS f ON f.fund_key = t.fund_key
    LEFT JOIN dim_customer AS c ON c.customer_id = t.customer_id
    LEFT JOIN silver_internal_accounts AS a ON a.account_id = t.account_id
)
SELECT grouping(year, fund_type, investor_profile, channel)::INTEGER AS rolled_up,
    year, fund_type, investor_profile, channel,
    sum(application_amount)::DECIMAL(20, 2) AS applications,
    sum(redemption_amount)::DECIMAL(20, 2) AS redemptions,
    count(DISTINCT customer_id) AS investor_count,
    count(*) AS transaction_count
FROM labelled
GROUP BY CUBE (year, fund_type, investor_profile, channel)
HAVING count(*) > 0
