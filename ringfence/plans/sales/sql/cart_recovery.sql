-- uses: clean_emails
WITH carts AS (
    SELECT row_id, nullif(cleaned, '') AS email, CASE
        WHEN strftime(try_strptime(data, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = data THEN try_strptime(data, '%Y-%m-%d %H:%M:%S')
        WHEN strftime(try_strptime(data, '%d/%m/%Y'), '%d/%m/%Y') = data THEN try_strptime(data, '%d/%m/%Y')
    END::DATE AS cart_date
    FROM leads LEFT JOIN clean_emails ON raw = email
    WHERE sheet = 'base_carrinho'
), placed AS (
    SELECT cleaned, compraid, datahora, valortotal
    FROM purchases JOIN buyers USING (clienteid) JOIN clean_emails ON raw = email
    WHERE ambiente = 'P'
)
SELECT
    row_id, cart_date, coalesce(DATE '2026-06-01' - cart_date, 0)::INTEGER AS days_since,
    compraid, (datahora::DATE - cart_date)::INTEGER AS days_to_order, valortotal
FROM carts LEFT JOIN placed ON cleaned = email AND datahora::DATE BETWEEN cart_date AND cart_date + 30
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY datahora, compraid) = 1
