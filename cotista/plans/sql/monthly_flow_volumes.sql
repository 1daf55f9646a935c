SELECT month_start, 'applications' AS tipo, sum(applications)::DECIMAL(20, 2) AS valor
FROM gold_internal_flows_monthly
GROUP BY month_start
UNION ALL
SELECT month_start, 'redemptions', sum(redemptions)::DECIMAL(20, 2)
FROM gold_internal_flows_monthly
GROUP BY month_start
