-- Each order with its buyer, its stamp read as UTC, and its local time.
SELECT
    purchases.*, nome, email, celular, cidade, uf,
    timezone('America/Sao_Paulo', timezone('UTC', datahora)) AS converted,
    if(codvendedor IS NULL OR codvendedor = '8000', converted, datahora) AS ordered_at,
    coalesce(ambiente = 'P' AND nome NOT ILIKE '%teste%', false) AS is_valid,
    if(codvendedor IS NULL, 'eCommerce', MAP {'8': 'Representantes', 'R': 'Renovacao'}[codvendedor[1]]) AS own_channel,
    coalesce(own_channel, if(codvendedor[:2] IN ('90', '93'), 'Receptivo', 'Call Center')) AS line_channel,
    coalesce(own_channel, if(codvendedor IN ('9186', '9323', '9325', '9326'), 'Receptivo', 'Call Center')) AS report_channel
FROM purchases LEFT JOIN buyers USING (clienteid)
