-- uses: last_settled_payment
SELECT
    program, expertise, area, invoice_type, payment_type, valor_total AS value, start_date, end_date,
    cpf, email, cidade AS city, address, uf AS state, concat(ddd, phone) AS phone, concat(ddd, phone_alt) AS phone_alt,
    order_id, user_id, user_name AS name, user_birth_date AS birth_date, user_age
FROM subscriptions LEFT JOIN last_settled_payment USING (user_id) LEFT JOIN buyers ON clienteid = user_id
WHERE end_date >= DATE '2026-08-01'
