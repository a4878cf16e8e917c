SELECT
    contact_id, substr(contact_id, 3, 11) AS contact_id_trimmed, started_date::DATE AS data_contato, tag,
    coalesce((
        SELECT arg_min(days, place)
        FROM (VALUES
            (1, 15, ['sem tag']),
            (2, 0, ['final de semana', 'transferencia', 'parou de interagir', 'abandono', 'tag']),
            (3, 15, ['automatica', 'metodo de pagamento', 'evento', 'bolsa gratuita']),
            (4, 180, ['semestre', 'sem interesse', 'sem tempo', 'analise de disciplinas']),
            (5, 30, ['matricula', 'aluno', 'financeiro', 'curso', 'metodologia', 'outra ies']),
            (6, 7, ['parou de responder', 'negociacao'])
        ) waits(place, days, terms), unnest(terms) listed(term)
        WHERE contains(lower(tag), term)
    ), if(tag = '', 0, 10)) AS retorno_em_dias,
    if(regexp_matches(lower(tag), 'numero errado|nao acionar|rel|fora do publico|engano'), 'Não_Retorno', 'retornar') AS status_retorno
FROM (
    SELECT * FROM chat_tickets
    WHERE started_date >= DATE '2025-12-01' AND account_id ILIKE '%saude%'
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY started_date DESC, ticket_id DESC) = 1
)
