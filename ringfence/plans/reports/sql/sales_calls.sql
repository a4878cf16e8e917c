-- The calls of the sales campaigns, with the area and list type of their mailing.
WITH terms(kind, place, term, label) AS (VALUES
    ('area', 1, 'mental', 'Psicologia'), ('area', 2, 'psicologia', 'Psicologia'), ('area', 3, 'multi', 'Multi'),
    ('area', 4, 'fisio', 'Fisioterapia'), ('area', 5, 'enf', 'Enfermagem'), ('area', 6, 'medic', 'Medicina'),
    ('area', 7, 'nutri', 'Nutrição'), ('area', 8, 'vet', 'Veterinária'), ('area', 9, 'ped', 'Pediatria'),
    ('area', 10, 'psiquia', 'Psiquiatria'),
    ('type', 1, 'legado', 'legado'), ('type', 2, 'evento', 'evento'), ('type', 3, 'cancel', 'cancelados'),
    ('type', 4, 'inativ', 'inativa'), ('type', 5, 'ativ', 'ativa'), ('type', 6, 'material', 'Material Rico'),
    ('type', 7, 'leads', 'Base Leads'), ('type', 8, 'carri', 'Carrinho')
), mailings AS (
    SELECT
        tablename,
        arg_min(label, place) FILTER (kind = 'area') AS named_area,
        arg_min(label, place) FILTER (kind = 'type') AS named_type
    FROM (SELECT DISTINCT tablename FROM calls) JOIN terms ON contains(lower(tablename), term)
    GROUP BY tablename
)
SELECT
    calls.*,
    coalesce(named_area, 'Outras Áreas') AS area,
    CASE campaign WHEN '1690' THEN 'Chamada_manual' WHEN '1553' THEN 'receptivoWay' ELSE named_type END AS base_type
FROM calls LEFT JOIN mailings USING (tablename)
WHERE campaign_id IN (1025, 1299, 1553, 1605, 1690) AND start_agent_date IS NOT NULL
