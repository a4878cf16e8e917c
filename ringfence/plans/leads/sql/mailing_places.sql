-- uses: lead_suppression_flags, clean_contacts, classify_cart_area
-- Each listed lead's file and position, with its mailing built alone and within the daily run.
WITH listed AS (
    SELECT row_id, flags.sheet, flags.phone, flags.email, position AS place, CASE flags.sheet
        WHEN 'base_carrinho' THEN carts.area || '_Carrinho'
        WHEN 'base_ATIVA' THEN spelt || '_Ativa'
        ELSE if(spelt = 'Enfermagem' AND lower(type) = 'inativo', 'Enfermagem_Inativo', NULL)
    END AS series
    FROM lead_suppression_flags flags
    JOIN clean_contacts USING (row_id)
    JOIN leads USING (row_id)
    LEFT JOIN classify_cart_area carts USING (row_id)
    LEFT JOIN unnest([
        'Enfermagem', 'Fisioterapia', 'Medicina', 'Saúde Mental', 'Pediatria', 'Psiquiatria', 'Nutrição', 'Veterinária', 'Multi'
    ]) areas(spelt) ON lower(spelt) = lower(leads.area)
    WHERE callable AND series IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY built, series ORDER BY place) AS position, (position + 499) // 500 AS part
    FROM (
        SELECT 'alone' AS built, * FROM listed
        UNION ALL
        SELECT 'daily', * FROM listed
        QUALIFY row_number() OVER (PARTITION BY phone ORDER BY list_position(['base_carrinho', 'base_inativa', 'base_ATIVA'], sheet)) = 1
    )
)
SELECT
    built, phone, sheet, row_id, email,
    format('_1605_{}_01062026_V{}_pt{}.csv', series, count(*) OVER (PARTITION BY built, series, part), part) AS file_name, position
FROM numbered
