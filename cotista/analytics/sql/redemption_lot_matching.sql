WITH latest AS (
    SELECT * FROM usable_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY export_date DESC) = 1
), summed AS (
    SELECT *, transaction_type = 'Aplicacao' AS pays_in,
        sum(if(pays_in, amount, 0)) OVER so_far AS paid, sum(if(pays_in, 0, amount)) OVER so_far AS asked
    FROM latest
    WHERE customer_id IS NOT NULL AND amount > 0 AND transaction_type IN ('Aplicacao', 'Resgate')
    WINDOW so_far AS (PARTITION BY customer_id, fund_key ORDER BY transaction_date, transaction_id)
), covered AS (
    SELECT *, asked - greatest(max(asked - paid) OVER so_far, 0) AS drawn FROM summed
    WINDOW so_far AS (PARTITION BY customer_id, fund_key ORDER BY transaction_date, transaction_id)
), placed AS (
    SELECT *, lag(drawn, 1, 0) OVER so_far AS drawn_before,
        max(drawn) OVER (PARTITION BY customer_id, fund_key) AS drawn_in_all
    FROM covered
    WINDOW so_far AS (PARTITION BY customer_id, fund_key ORDER BY transaction_date, transaction_id)
), parts AS (
    SELECT customer_id, fund_key, s.transaction_id AS subscription_id,
        r.transaction_id AS redemption_id, s.transaction_date AS subscription_date,
        r.transaction_date AS redemption_date,
        least(s.paid, r.drawn) - greatest(s.paid - s.amount, r.drawn_before) AS part
    FROM placed s JOIN placed r USING (customer_id, fund_key) WHERE s.pays_in AND NOT r.pays_in
    UNION ALL
    SELECT customer_id, fund_key, transaction_id, NULL, transaction_date, NULL,
        least(amount, paid - drawn_in_all)
    FROM placed WHERE pays_in
    UNION ALL
    SELECT customer_id, fund_key, NULL, transaction_id, NULL, transaction_date,
        amount - (drawn - drawn_before)
    FROM placed WHERE NOT pays_in
)
SELECT * EXCLUDE (part), part::DECIMAL(20, 2) AS amount,
    (redemption_date - subscription_date)::INT AS holding_days
FROM parts WHERE part > 0
