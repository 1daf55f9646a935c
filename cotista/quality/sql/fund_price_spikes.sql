SELECT fund_cnpj, date, report_seq,
    lag(share_value) OVER days AS previous_price,
    share_value,
    lead(share_value) OVER days AS next_price
FROM current_fund_days
WHERE share_value > 0
WINDOW days AS (PARTITION BY fund_cnpj ORDER BY date)
QUALIFY previous_price IS NOT NULL AND next_price IS NOT NULL
    AND (
        share_value >= 5 * greatest(previous_price, next_price)
        OR share_value * 5 <= least(previous_price, next_price)
    )
