-- uses: screenable_leads
SELECT
    list_name, count(DISTINCT copy) AS row_count, count(DISTINCT phone) AS phone_count,
    min(copy) AS first_copy, max(copy) AS last_copy
FROM unnest(['fisioterapia_inativa', 'clinica_perdida', 'programas_ativa', 'carrinho']) lists(list_name)
LEFT JOIN screenable_leads ON list_name = CASE
    WHEN sheet = 'base_carrinho' THEN 'carrinho'
    WHEN sheet = 'base_ATIVA' THEN if(regexp_matches(lower(program), 'proenf|profisio'), 'programas_ativa', NULL)
    WHEN lower(area) = 'fisioterapia' AND lower(type) = 'inativa' THEN 'fisioterapia_inativa'
    WHEN lower(area) IN ('medicina', 'enfermagem') AND lower(type) IN ('inativo', 'cancelado') THEN 'clinica_perdida'
END
GROUP BY list_name
