-- uses: active_subscribers
SELECT
    row_number() OVER (
        ORDER BY end_date DESC, [coalesce('+' || cell, '') FOR cell IN [
            name, cpf, email, phone, phone_alt, program, area, expertise, address, city, birth_date, payment_type, invoice_type
        ]]
    ) AS row_id,
    'base_ATIVA' AS sheet,
    *
FROM (
    SELECT DISTINCT
        name, cpf, email, phone, phone_alt, program, area, expertise, email || ';' || phone AS copy, address, city,
        birth_date::TEXT AS birth_date, payment_type, invoice_type, end_date::TEXT AS end_date
    FROM active_subscribers
)
