WITH firsts AS (
    SELECT *, count(*) OVER (PARTITION BY fund_cnpj, date) AS filings
    FROM typed_reports
    QUALIFY row_number() OVER (PARTITION BY fund_cnpj, date ORDER BY report_seq) = 1
)
SELECT fund_cnpj, date, filings,
    firsts.source_month AS first_source_month, latest.source_month AS latest_source_month,
    firsts.share_value AS first_share_value, latest.share_value AS latest_share_value,
    firsts.net_worth AS first_net_worth, latest.net_worth AS latest_net_worth
FROM firsts
JOIN current_fund_days AS latest USING (fund_cnpj, date)
WHERE first_share_value IS DISTINCT FROM latest_share_value
    OR first_net_worth IS DISTINCT FROM latest_net_worth
