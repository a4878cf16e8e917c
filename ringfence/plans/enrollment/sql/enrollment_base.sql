-- uses: recode_applicants, applicant_call_summary
SELECT
    row_id, ies, subscription_id AS cod_candidato, upper(name) AS nome, email, contact_id, cpf, celular,
    registration_at::DATE AS data_inscricao, campus AS polo, last_course_name AS curso, tipo_ingresso, status,
    last_activity_at::DATE AS data_do_lead, last_ticket_interaction_at::DATE AS data_da_tabulacao,
    qtd_hsm, recoded.last_ticket_tag, telefone, qtd_call, last_tab
FROM applicants
JOIN recode_applicants recoded USING (row_id)
LEFT JOIN applicant_call_summary ON telefone = celular
WHERE registration_at >= DATE '2026-01-01' AND person_stage <> 'enrolled'
    AND subscription_status IN ('Inscrito', 'Avaliado', 'Pré-Matriculado', 'Desclassificado')
    AND coalesce(is_high_school_graduate, true) AND ies IS NOT NULL
    AND NOT list_contains([recoded.last_ticket_tag, last_tab], 'Não_acionar')
