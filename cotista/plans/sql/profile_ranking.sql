SELECT fund_type,
    row_number() OVER (PARTITION BY fund_type ORDER BY applications DESC, investor_profile)
        AS position,
    * EXCLUDE (fund_type)
FROM gold_investor_profile_fund_type
