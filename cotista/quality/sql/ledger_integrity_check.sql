WITH counts AS (
    SELECT count(*) AS rows_checked,
        count(*) - count(DISTINCT t.transaction_id) AS repeated_id,
        count(*) FILTER (t.transaction_date IS NULL) AS invalid_date,
        count(*) FILTER (t.amount IS NULL) AS invalid_amount,
        count(*) FILTER (t.amount <= 0) AS nonpositive_amount,
        count(*) - count(*) FILTER (t.transaction_type IN ('Aplicacao', 'Resgate')) AS unknown_type,
        count(*) FILTER (f.fund_key IS NULL) AS unknown_fund,
        count(*) FILTER (c.customer_id IS NULL) AS unknown_customer,
        count(*) FILTER (a.account_id IS NULL) AS unknown_account,
        count(*) FILTER (t.customer_id <> a.customer_id) AS wrong_owner,
        count(*) FILTER (t.transaction_date < a.account_open_date) AS before_opening,
        count(*) FILTER (year(t.transaction_date) NOT BETWEEN 2021 AND 2026) AS outside_calendar
    FROM typed_transactions AS t
    LEFT JOIN dim_fund AS f ON f.fund_key = t.fund_key
    LEFT JOIN dim_customer AS c ON c.customer_id = t.customer_id
    LEFT JOIN silver_internal_accounts AS a ON a.account_id = t.account_id
)
SELECT check_name, rows_checked, violations
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME check_name VALUE violations)
