-- uses: reported_lines
SELECT
    strftime(datahora, '%H:00') AS hr,
    coalesce(if(area ILIKE '%mental%', 'Psicologia', area), usual_area, 'Outras Áreas') AS area,
    report_channel AS channel, count(*) AS line_count, sum(prorated) AS revenue
FROM reported_lines LEFT JOIN (
    SELECT produtoid, arg_min(label, place) AS usual_area
    FROM products JOIN (VALUES
        (1, 'PROURGEM|PROENDÓCRINO|PRO-UROLOGIA|PROTERAPÊUTICA', 'Medicina'),
        (2, 'PROEMED|PRORN|PRONEUROPED', 'Pediatria'),
        (3, 'PROPSIQ|PROPSICOMED', 'Psiquiatria'),
        (4, 'PROMEVET', 'Veterinária'),
        (5, 'PRONUTRI', 'Nutrição'),
        (6, '(?is).*proenf.*', 'Enfermagem'),
        (7, '(?is).*profisio.*', 'Fisioterapia'),
        (8, 'PRONEUROPSI|PROPSICO|PROCOGNITIVA', 'Psicologia')
    ) rules(place, pattern, label) ON regexp_full_match(nomeresumido, pattern)
    GROUP BY produtoid
) USING (produtoid)
GROUP BY 1, 2, 3
