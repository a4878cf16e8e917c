-- uses: dated_orders
WITH program_lines AS (
    SELECT compraid, valor FROM purchase_items JOIN products USING (produtoid) WHERE tipoproduto = 'P'
)
SELECT month, reason, count(*) AS order_count, sum(coalesce(valortotal, 0))::DECIMAL(28, 2) AS charged
FROM (
    SELECT date_trunc('month', converted)::DATE AS month, valortotal, CASE
        WHEN ambiente IS DISTINCT FROM 'P' THEN 'not_production'
        WHEN nome IS NULL THEN 'no_buyer'
        WHEN nome ILIKE '%teste%' THEN 'test_buyer'
        WHEN NOT EXISTS (FROM purchase_items line WHERE line.compraid = o.compraid) THEN 'no_lines'
        WHEN NOT EXISTS (FROM program_lines line WHERE line.compraid = o.compraid) THEN 'no_program_lines'
        WHEN valortotal IS NOT NULL AND (SELECT sum(valor) FROM program_lines line WHERE line.compraid = o.compraid) <> 0 THEN 'reported'
        ELSE 'not_prorated'
    END AS reason
    FROM dated_orders o
)
GROUP BY month, reason
