SELECT customer_id, customer_name, investor_profile, city, state,
    try_cast(regexp_extract(birth_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS birth_date,
    try_cast(regexp_extract(signup_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS signup_date
FROM internal_customers
