SELECT telefone, qtd_call, if(
    regexp_matches(lower(outcome), 'matricula|recusa|nao acionar|sem interesse|inadimplente|ja e aluno|telefone incorreto|sem afinidade'),
    'Não_acionar', outcome
) AS last_tab
FROM (
    SELECT
        right(regexp_replace(phone_number, '[^0-9]', '', 'g'), 11) AS telefone, count(*) AS qtd_call,
        last(disposition_nivel_1 ORDER BY start_agent_date, call_id) AS outcome
    FROM calls
    WHERE start_agent_date >= DATE '2026-05-01'
    GROUP BY 1
)
WHERE telefone <> ''
