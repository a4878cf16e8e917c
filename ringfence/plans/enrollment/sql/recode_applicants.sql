SELECT
    row_id,
    if(sk_product IN ('11', '14', '19', '22', '34', '43'), 'IES' || sk_product, NULL) AS ies,
    right(regexp_replace(phone, '[^0-9]', '', 'g'), 11) AS celular,
    coalesce(
        MAP {
            '75': 'PROUNI', '100': 'ENEM', '9': 'Transferencia', '8': 'Transferencia Interna',
            '74': 'Vestibular online', 'Posgraduacao': 'PosGraduação', '001': 'Teste Forma Ingresso',
            '11': '2º Graduação(Ex Aluno)', '11-1': '2º Graduação'
        }[ingress_mode],
        if(regexp_matches(lower(ingress_mode), 'transfer[eê]nciainterna'), 'Transferencia Interna', NULL),
        if(ingress_mode ILIKE '%vestibular%', 'Vestibular online', ingress_mode)
    ) AS tipo_ingresso,
    if(subscription_status = 'Desclassificado', 'Inscrito', subscription_status) AS status,
    coalesce(hsm_count, 0) AS qtd_hsm,
    if(
        regexp_matches(lower(last_ticket_tag), 'matricula|recusa|nao acionar|sem interesse|inadimplente|ja e aluno|telefone incorreto|sem afinidade'),
        'Não_acionar', last_ticket_tag
    ) AS last_ticket_tag
FROM applicants
