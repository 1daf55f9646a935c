WITH moves AS (
    SELECT *, make_date(date_key // 10000, date_key // 100 % 100, 1) AS month
    FROM fact_transactions WHERE customer_id IS NOT NULL
), members AS (
    SELECT customer_id, min(month) AS cohort_month
    FROM moves WHERE transaction_type = 'Aplicacao' AND amount > 0 GROUP BY ALL
), standings AS (
    SELECT cohort_month, month_start, customer_id, bool_or(month = month_start) AS active,
        sum(net_flow_amount) FILTER (month = month_start) AS flow, sum(net_flow_amount) > 0 AS stays
    FROM members
    JOIN moves USING (customer_id)
    JOIN (SELECT DISTINCT month_start FROM dim_date) ON month_start >= greatest(cohort_month, month)
    GROUP BY cohort_month, month_start, customer_id
)
SELECT cohort_month, month_start, date_diff('month', cohort_month, month_start)::INT AS months_since,
    count(*) AS cohort_size, count(*) FILTER (active) AS active_investors,
    coalesce(sum(flow), 0)::DECIMAL(20, 2) AS net_flow_amount,
    count(*) FILTER (stays) AS retained_investors, retained_investors / cohort_size AS retention_rate
FROM standings
GROUP BY cohort_month, month_start
