WITH lagged AS (
    SELECT *, unnest([0, 1, 2, 3]) AS lag_months FROM flows_by_fund_type WHERE fund_type IS NOT NULL
), measured AS (
    SELECT fund_type, lag_months, count(selic_monthly_pct) AS months_count,
        corr(net_flow, selic_monthly_pct) AS correlation,
        regr_slope(net_flow, selic_monthly_pct) AS slope,
        months_count >= 3 AND count(DISTINCT selic_monthly_pct) > 1
            AND count(DISTINCT net_flow) FILTER (selic_monthly_pct IS NOT NULL) > 1 AS meaningful
    FROM lagged
    LEFT JOIN fact_macro_monthly AS rates
        ON rates.month_start = lagged.month_start - to_months(lag_months) AND selic_monthly_pct <> 0
    GROUP BY fund_type, lag_months
)
SELECT fund_type, lag_months, months_count,
    CASE WHEN meaningful THEN correlation END AS correlation,
    CASE WHEN meaningful THEN slope END AS slope
FROM measured
