-- Each registered fund's name, and why it can't be used if that is so.
WITH stripped AS (
    SELECT fund_cnpj, public_fund_name,
        regexp_replace(public_fund_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS name,
        regexp_replace(fund_cnpj, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS id
    FROM silver_cvm_registry
)
SELECT fund_cnpj, public_fund_name,
    CASE
        WHEN coalesce(name, '') = '' THEN 'no_name'
        WHEN name = id OR regexp_full_match(name, '\d\d\.\d{3}\.\d{3}/\d{4}-\d\d') THEN 'name_is_id'
    END AS problem
FROM stripped
