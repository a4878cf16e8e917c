-- SQL has no compatibility decomposition, so this needs a table folded_texts(programa, folded).
SELECT row_id, folded, coalesce((
    SELECT arg_min(label, place)
    FROM (VALUES
        (1, 'Psiquiatria', ['PROPSICOMED']),
        (2, 'Psicologia', ['PRONEUROPSI', 'PROAPSI', 'PROCOGNITIVA', 'PROPSICO']),
        (3, 'Psiquiatria', ['PROPSIQ']),
        (4, 'Pediatria', ['PROEMPED', 'PRONEUROPED', 'PROPED', 'PRORN', 'PROTIPED']),
        (5, 'Enfermagem', ['PROENF/APS', 'PROENF/SMN', 'PROENF/TI', 'PROENF-URG']),
        (6, 'Fisioterapia', ['PROFISIO/TRAUMA', 'PROFISIO/TO+', 'PROFISIO/TIA', 'PROFISIO/PED', 'PROFISIO/NEURO', 'PROFISIO/ESP', 'PROFISIO/CARDIO']),
        (7, 'Multi', ['PROPALIATIVO']),
        (8, 'Nutrição', ['PRONUTRI']),
        (9, 'Veterinária', ['PROMEVET']),
        (10, 'Medicina', ['PROACI', 'PROAGO', 'PROAMI', 'PROANESTESIA', 'PROATO', 'PROCARDIOL', 'PROCLIM', 'PROENDOCRINO', 'PROENDOGASTRO',
                          'PROGER', 'PROMEDE', 'PROMEF', 'PRONEURO', 'PRO-ORL', 'PRORAD', 'PROTERAPEUTICA', 'PROURGEM'])
    ) areas(place, label, terms), unnest(terms) listed(term)
    WHERE contains(folded, term)
), 'Não identificado') AS area
FROM leads LEFT JOIN folded_texts USING (programa)
WHERE sheet = 'base_carrinho'
