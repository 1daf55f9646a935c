WITH arrays AS (
    SELECT response_id, series_code,
        json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS items
    FROM indicator_responses
    WHERE series_code IN (11, 433)
), entries AS (
    SELECT response_id, series_code, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM arrays
), typed AS (
    SELECT response_id, place,
        CASE series_code WHEN 11 THEN 'selic_daily_pct' ELSE 'ipca_monthly_pct' END AS indicator,
        regexp_extract(item ->> 'data', '^ *(\d\d/\d\d/\d{4}) *$', 1) AS day_text,
        regexp_extract(item ->> 'valor', '^ *([+-]?\d+([.,]\d+)?) *$', 1) AS value_text,
        try_strptime(day_text, '%d/%m/%Y')::DATE AS date,
        try_cast(replace(value_text, ',', '.') AS DOUBLE) AS value
    FROM entries
)
SELECT indicator, date, value
FROM typed
WHERE year(date) BETWEEN 2021 AND 2026 AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY indicator, date ORDER BY response_id DESC, place DESC) = 1
