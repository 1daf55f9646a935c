WITH versions AS (
    SELECT month_start, fund_key,
        (sum(net_flow_amount) FILTER (export_date <= DATE '2025-12-31'))::DECIMAL(20, 2)
            AS old_net_flow,
        sum(net_flow_amount)::DECIMAL(20, 2) AS new_net_flow,
        nullif(count(*) FILTER (export_date <= DATE '2025-12-31'), 0) AS old_count,
        count(*) AS new_count
    FROM usable_transactions
    JOIN dim_fund USING (fund_key)
    WHERE year(month_start) BETWEEN 2021 AND 2026
        AND fund_name IS NOT NULL AND fund_type IS NOT NULL
    GROUP BY month_start, fund_key
)
SELECT month_start, fund_key, CASE WHEN old_count IS NULL THEN 'added' ELSE 'changed' END AS change,
    old_net_flow, new_net_flow, old_count, new_count
FROM versions
WHERE old_count IS DISTINCT FROM new_count
