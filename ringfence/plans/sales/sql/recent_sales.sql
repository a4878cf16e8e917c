-- uses: dated_orders, classify_order_lines
SELECT
    item_id, right(translate(celular, '()- ', ''), 11) AS celular, tipoproduto, dt, compraid AS id,
    clienteid AS user_id, nome AS name, lower(email) AS email, cidade AS city, uf AS state,
    produtoid AS product_id, program, labels.area,
    valor::DOUBLE * valortotal / nullif(sum(valor) OVER (PARTITION BY compraid), 0) AS value,
    formapagamento AS payment_type, codvendedor AS channel_id, channel
FROM purchase_items
JOIN dated_orders USING (compraid)
JOIN products USING (produtoid)
JOIN classify_order_lines labels USING (item_id)
WHERE is_valid AND tipoproduto IN ('P', 'C') AND codvendedor IS DISTINCT FROM '123' AND converted >= DATE '2026-03-01'
