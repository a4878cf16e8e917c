-- uses: dated_orders
SELECT *, valor::DOUBLE * valortotal / nullif(sum(valor) OVER (PARTITION BY compraid), 0) AS prorated
FROM purchase_items JOIN dated_orders USING (compraid) JOIN products USING (produtoid)
WHERE is_valid AND tipoproduto = 'P' AND converted >= DATE '2026-03-01'
