-- What each call outcome means for the score and for the next contact.
SELECT
    disposition_nivel_1 AS outcome,
    regexp_matches(said, 'badnumber|badline_qtd|canceldial|noanswer') AS failed,
    regexp_matches(said, 'acionar|improdutivo caixa postal nao atende|hsm|desconhece|improdutivo numero errado|afinidade|recusa') AS refused,
    regexp_matches(said, 'badnumber|fora do publico|nao acionar|desconhece|numero errado|sem afinidade|sem interesse') AS opted_out,
    coalesce((
        SELECT arg_min(days, place)
        FROM (VALUES
            (1, 0, ['agendado', 'outra plataforma']),
            (2, 15, ['nao localizado', 'bolsa gratuita']),
            (3, 30, ['matricula', 'financeiro', 'outra formacao', 'curso de interesse', 'outra ies', 'analise de disciplinas', 'metodologia']),
            (4, 7, ['ligacao falhando', 'ligacao caiu', 'sem audio', 'nao informou', 'nao atende', 'apresentacao', 'metodo pagamento', 'intresse em evento']),
            (5, 60, ['inadimplente']),
            (6, 180, ['semestre', 'nao quer ead', 'sem tempo', 'sem interesse'])
        ) waits(place, days, terms), unnest(terms) listed(term)
        WHERE contains(said, term)
    ), 0) AS wait_days
FROM (SELECT DISTINCT disposition_nivel_1, lower(coalesce(disposition_nivel_1, '')) AS said FROM calls)
