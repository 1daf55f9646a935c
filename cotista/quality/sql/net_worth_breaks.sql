WITH paired AS (
    SELECT *, lag(date) OVER days AS previous_date,
        (lag(net_worth) OVER days)::DOUBLE AS previous_worth,
        lag(share_value) OVER days AS previous_price
    FROM current_fund_days
    WINDOW days AS (PARTITION BY fund_cnpj ORDER BY date)
)
SELECT fund_cnpj, date, previous_date, net_worth,
    previous_worth * share_value / previous_price
        + coalesce(daily_application, 0) - coalesce(daily_redemption, 0) AS expected_net_worth
FROM paired
WHERE previous_worth > 0 AND previous_price > 0
    AND abs(net_worth - expected_net_worth) > 0.01 * previous_worth
