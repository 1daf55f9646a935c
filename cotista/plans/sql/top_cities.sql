SELECT row_number() OVER (ORDER BY applications DESC, state, city) AS position,
    state, city, city || ' - ' || state AS cidade_uf, * EXCLUDE (state, city)
FROM gold_city_investment
QUALIFY position <= 15
