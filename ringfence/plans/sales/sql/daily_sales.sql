-- uses: reported_lines
SELECT
    ordered_at::DATE AS data,
    count(*) FILTER (own_channel IS NULL) AS ven_cc,
    sum(prorated) FILTER (own_channel IS NULL) AS receita_cc,
    count(*) FILTER (codvendedor LIKE '8%') AS ven_representantes,
    sum(prorated) FILTER (codvendedor LIKE '8%') AS receita_representantes,
    count(*) FILTER (codvendedor IS NULL) AS ven_site,
    sum(prorated) FILTER (codvendedor IS NULL) AS receita_site,
    count(*) AS vendas_geral,
    sum(prorated) AS receita_geral
FROM reported_lines
GROUP BY 1
