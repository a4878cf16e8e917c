-- uses: dated_orders
SELECT
    item_id, ordered_at::DATE AS dt, line_channel AS channel,
    coalesce(standard_code, nomeresumido) AS program, coalesce(area, usual_area) AS area
FROM purchase_items
JOIN dated_orders USING (compraid)
LEFT JOIN products USING (produtoid)
LEFT JOIN (VALUES
    ('PROENDÓCRINO', 'PROENDOCRINO', 'Medicina'), ('PROENF-URG', 'PROENF/URG', 'Enfermagem'),
    ('PROFISIO/NEURO', 'PROFISIO/NEF', 'Fisioterapia'), ('PROFISIO/TRAUMA', 'PROFISIO/TO', 'Fisioterapia'),
    ('PROMEVET', 'PROMEVET/PA', 'Veterinária'), ('PROTERAPÊUTICA', 'PROTERAPEUTICA', 'Medicina'),
    ('PROURGEM', 'PROURGEN', 'Medicina'), ('PRO-UROLOGIA', 'PROUROLOGIA', 'Medicina')
) codes(nomeresumido, standard_code, usual_area) USING (nomeresumido)
