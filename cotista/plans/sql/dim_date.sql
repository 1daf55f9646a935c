SELECT strftime(day, '%Y%m%d')::INTEGER AS date_key, day::DATE AS date,
    year(day)::INTEGER AS year, quarter(day)::INTEGER AS quarter, month(day)::INTEGER AS month,
    date_trunc('month', day)::DATE AS month_start, strftime(day, '%b') AS month_name
FROM generate_series(DATE '2021-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS days(day)
