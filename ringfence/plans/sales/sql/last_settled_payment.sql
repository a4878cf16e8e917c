SELECT
    cliente AS user_id, payment_id,
    (SELECT first(programa_produto ORDER BY produtoid) FROM products WHERE trim(codigo_produto, ' ') = lpad(cod_produto, 9, '0')) AS programa,
    valor_total, data_emissao
FROM (
    SELECT * FROM payments
    WHERE data_baixa IS NOT NULL AND data_vencto >= DATE '2026-04-02' AND tipo_produto <> 'curso'
    QUALIFY row_number() OVER (PARTITION BY cliente ORDER BY data_emissao DESC NULLS FIRST, payment_id DESC) = 1
)
